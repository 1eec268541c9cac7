"""A layered run writes each heavy intermediate once and gives the same answers."""

import os

from martflow.plans import queries as q
from martflow.plans.layers import build_layers
from martflow.plans.warehouse import Warehouse
from martflow.sources.topics import path_exists


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_layered_run_matches_direct_plans(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    layers = str(tmp_path / "layers")
    wh = build_layers(spark, source, layers)
    for name in ("ods_parsed_log", "dwd_repaired_log", "dwm_order_wide", "dws_visitor_stats", "dim_sku_info"):
        assert path_exists(spark, f"{layers}/{name}/_SUCCESS"), name
    direct = Warehouse(spark, source)
    assert _rows(wh.visitor_stats) == _rows(direct.visitor_stats)
    assert _rows(wh.payment_wide.drop("pay_ts")) == _rows(q.payment_wide_job(spark, source))
    keep = ["stt", "sku_id", "order_ct", "order_amount", "display_ct"]
    assert _rows(wh.product_stats.select(*keep)) == _rows(direct.product_stats.select(*keep))
