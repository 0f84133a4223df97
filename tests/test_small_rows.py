"""Hand-written rows with the edge cases the reports must handle: blank numbers, a
blank last field, a shop without payments, an unknown shop, rows on cutoff dates."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paylens.operators import history

# Made-up shops and payments for the tests.
SHOPS = [
    (1, "北京", 10, 20, 4, 12, 2, "food", "drinks", "奶茶"),
    (2, "上海", 11, 15, None, None, 0, "food", "fast food", "中式快餐"),
    (3, "杭州", 12, 8, 3, 0, 1, "retail", "grocery", None),
    (4, "北京 ", 13, 10, 5, 7, 1, "food", "drinks", "奶茶"),
    (5, "深圳", 14, 30, 2, 1, 0, "food", "drinks", "奶茶"),
]
PAYS = [
    (1, 1, 1, "2016-10-24 23:00:00"),
    (2, 1, 1, "2016-10-25 18:00:00"),
    (3, 1, 2, "2016-10-25 09:00:00"),
    (4, 2, 1, "2016-10-25 12:00:00"),
    (5, 2, 4, "2016-09-30 10:00:00"),
    (6, 2, 3, "2016-07-31 08:00:00"),
    (7, 123456789, 2, "2016-10-31 20:00:00"),
    (8, 3, 99, "2016-10-30 11:00:00"),
    (9, 1, 1, "2016-10-25 07:00:00"),
]


@pytest.fixture(scope="module")
def frames(spark):
    shops = spark.createDataFrame(
        SHOPS,
        "shop_id bigint, city_name string, location_id int, per_pay int, score int, comment_cnt int, "
        "shop_level int, cate_1_name string, cate_2_name string, cate_3_name string",
    )
    pays = spark.createDataFrame(PAYS, "seq bigint, user_id bigint, shop_id bigint, pay_time string")
    return shops, pays


def test_history_keeps_last_in_log_order(frames):
    shops, pays = frames
    rows = {(r.user_id, str(r.pay_date)): r for r in history.history_last_per_day(shops, pays).collect()}
    assert len(rows) == 6
    # User 1 paid three times on 2016-10-25; seq 9 is last in the log though earliest in time.
    assert rows[(1, "2016-10-25")].seq == 9
    assert rows[(123456789, "2016-10-31")].row_key == "12345678920161031"
    assert rows[(1, "2016-10-24")].row_key == "0000000120161024"
    assert all(r.shop_id != 99 for r in rows.values())
