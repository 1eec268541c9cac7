"""Fields the warehouse reads from each shop table's row images, typed by name.

Images carry whole rows; only these fields are parsed.  Money is
``decimal(16,2)``; ids and counts are ``bigint``; times stay UTC text.
"""

from __future__ import annotations

MONEY = "decimal(16,2)"

IMAGE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "order_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("province_id", "bigint"), ("order_status", "string"),
        ("total_amount", MONEY), ("activity_reduce_amount", MONEY), ("coupon_reduce_amount", MONEY),
        ("original_total_amount", MONEY), ("feight_fee", MONEY),
        ("create_time", "string"), ("operate_time", "string"), ("expire_time", "string"),
    ],
    "order_detail": [
        ("id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"), ("sku_name", "string"),
        ("order_price", MONEY), ("sku_num", "bigint"), ("split_total_amount", MONEY),
        ("split_activity_amount", MONEY), ("split_coupon_amount", MONEY), ("create_time", "string"),
    ],
    "payment_info": [
        ("id", "bigint"), ("order_id", "bigint"), ("user_id", "bigint"), ("payment_type", "string"),
        ("subject", "string"), ("total_amount", MONEY), ("create_time", "string"),
        ("callback_time", "string"),
    ],
    "cart_info": [("id", "bigint"), ("user_id", "bigint"), ("sku_id", "bigint"), ("sku_num", "bigint"),
                  ("cart_price", MONEY), ("create_time", "string")],
    "favor_info": [("id", "bigint"), ("user_id", "bigint"), ("sku_id", "bigint"), ("create_time", "string")],
    "order_refund_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"),
        ("refund_num", "bigint"), ("refund_amount", MONEY), ("create_time", "string"),
    ],
    "comment_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("sku_id", "bigint"), ("order_id", "bigint"),
        ("appraise", "string"), ("create_time", "string"),
    ],
    "order_status_log": [("id", "bigint"), ("order_id", "bigint"), ("order_status", "string"),
                         ("operate_time", "string")],
    "coupon_use": [("id", "bigint"), ("coupon_id", "bigint"), ("user_id", "bigint"), ("order_id", "bigint"),
                   ("coupon_status", "string"), ("get_time", "string")],
    "user_info": [
        ("id", "bigint"), ("login_name", "string"), ("nick_name", "string"), ("name", "string"),
        ("user_level", "string"), ("birthday", "string"), ("gender", "string"),
        ("create_time", "string"), ("operate_time", "string"),
    ],
    "sku_info": [
        ("id", "bigint"), ("spu_id", "bigint"), ("price", MONEY), ("sku_name", "string"),
        ("tm_id", "bigint"), ("category3_id", "bigint"),
    ],
    "spu_info": [("id", "bigint"), ("spu_name", "string"), ("category3_id", "bigint"), ("tm_id", "bigint")],
    "base_trademark": [("id", "bigint"), ("tm_name", "string"), ("logo_url", "string")],
    "base_category3": [("id", "bigint"), ("name", "string")],
    "base_province": [
        ("id", "bigint"), ("name", "string"), ("area_code", "string"), ("iso_code", "string"),
        ("iso_3166_2", "string"),
    ],
}

# Dimension tables whose row count does not grow with traffic; they are
# broadcast after a size check.
FIXED_DIMENSIONS = ("base_province", "base_trademark", "base_category3")

# Comment appraisal code of a good review.
APPRAISE_GOOD = "1201"


def fields(table: str, names: list[str] | None = None) -> list[tuple[str, str]]:
    spec = IMAGE_FIELDS[table]
    if names is None:
        return spec
    by_name = dict(spec)
    return [(n, by_name[n]) for n in names]
