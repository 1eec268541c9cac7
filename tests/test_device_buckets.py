"""Steps of the page stream that take many devices in one call."""

import pandas as pd

from martflow.streaming.logs import _claim_rows
from martflow.streaming.visits import _bounce_processor


class State:
    """The state of one bucket, as the stream hands it to a step."""

    def __init__(self, watermark=0):
        self.exists, self.get, self.timer, self.watermark = False, None, None, watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, ms):
        assert ms > self.watermark
        self.timer = ms

    def getCurrentWatermarkMs(self):
        return self.watermark


def test_each_device_keeps_its_first_claim():
    state = State()

    def flags(*rows):
        frame = pd.DataFrame(rows, columns=["seq", "mid"]).assign(bucket=0)
        return {row.seq: row.is_new for out in _claim_rows((0,), [frame], state) for row in out.itertuples()}

    assert flags((3, "a"), (1, "a"), (2, "b"), (4, None)) == {1: "1", 2: "1", 3: "0", 4: "1"}
    assert flags((5, "a"), (6, "c"), (7, None)) == {5: "0", 6: "1", 7: "0"}


def test_pages_of_other_devices_decide_nothing():
    state = State(watermark=30_000)
    process = _bounce_processor(10_000)

    def bounced(*rows):
        frame = pd.DataFrame(rows, columns=["mid", "ts", "seq", "entry"]).assign(vc="v", ch="c", ar="a", is_new="0")
        return sorted(seq for out in process((0,), [frame] if rows else [], state) for seq in out["seq"])

    # "a" leaves at once; "b" goes on; "c" enters again; "d" and "e" aren't decided yet.
    assert bounced(("b", 1_000, 2, True), ("a", 900, 1, True), ("b", 5_000, 3, False), ("c", 2_000, 4, True),
                   ("c", 3_000, 5, True), ("d", 25_000, 6, True), ("e", 31_000, 7, False)) == [1, 4, 5]
    assert sorted(state.get[0]) == ["d", "e"] and state.timer == 35_000
    state.watermark = 45_000
    assert bounced(("e", 29_500, 8, True)) == [6]
    assert not state.exists
