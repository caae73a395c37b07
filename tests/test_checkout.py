import json

import pytest
from hypothesis import given, settings, strategies as st

from shopflow.operators import checkout
from tests.helpers import events, rows

CART = [{"product_id": 101, "amount": 2, "price": "1.234,50", "currency": "€", "option": [
    {"option_label": "alloy", "value_label": "White Gold", "value_id": 7},
    {"option_label": "diamond", "value_label": "Sapphire", "value_id": 31}]}]


def checkout_event(_id, cart, **kw):
    base = {"_id": _id, "collection": "checkout_success", "time_stamp": 1585699200,
            "cart_products": cart if cart is None or isinstance(cart, str) else json.dumps(cart)}
    base.update(kw)
    return base


def test_staged_line_from_example_cart(spark):
    ev = events(spark, [checkout_event("e1", CART, order_id="9001.0", email_address="  ",
                                       device_id="d1", store_id="1")])
    out = checkout.stg_checkout_lines(ev).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.order_id, str(r.order_date), r.email_address, r.order_qty, r.sales_amount) == \
        ("9001", "2020-04-01", None, 2, 1234.5)
    assert (r.currency, r.currency_name, r.alloy_name, r.stone_name, r.product_id) == \
        ("€", "Euro", "White Gold", "Sapphire", "101")


def test_order_id_suffix_only_single_trailing_zero(spark):
    ev = events(spark, [checkout_event(f"e{i}", CART, order_id=o)
                        for i, o in enumerate(["9001.0", "9001.00", "9001.0 ", None])])
    got = rows(checkout.clean_checkout_fields(ev), "event_id", "order_id")
    assert got == sorted([("e0", "9001"), ("e1", "9001.00"), ("e2", "9001.0 "), ("e3", None)], key=repr)


def test_lines_without_option_array_disappear_unless_kept(spark):
    lines = [dict(CART[0], option=[]), dict(CART[0], product_id=102, option=""),
             {k: v for k, v in CART[0].items() if k != "option"} | {"product_id": 103},
             dict(CART[0], product_id=104, option=[{"option_label": "size", "value_label": "55", "value_id": 1}])]
    ev = events(spark, [checkout_event("e1", lines)])
    staged = checkout.stg_checkout_lines(ev)
    assert rows(staged, "product_id", "alloy_name", "stone_name") == [("104", None, None)]
    kept = checkout.stg_checkout_lines(ev, keep_optionless=True)
    assert rows(kept, "product_id") == [("101",), ("102",), ("103",), ("104",)]


def test_equal_lines_merge_with_separate_maxima(spark):
    a = {"product_id": 5, "amount": 1, "price": "10.00", "currency": "$",
         "option": [{"option_label": "alloy", "value_label": "White", "value_id": "10"}]}
    b = dict(a, option=[{"option_label": "alloy", "value_label": "Red", "value_id": "9"}])
    ev = events(spark, [checkout_event("e1", [a, b]), checkout_event("e1", [a, b])])  # a repeated raw row
    staged = checkout.stg_checkout_lines(ev)
    assert rows(staged, "order_qty", "alloy_name", "alloy_id") == [(1, "White", "9")]
    by_pos = checkout.stg_checkout_lines(ev, by_position=True)
    assert rows(by_pos, "line_position", "alloy_name", "alloy_id") == [(0, "White", "10"), (1, "Red", "9")]


@pytest.mark.parametrize("raw,expected", [
    ("1'234.50", 1234.5), ("1.234,50", 1234.5), ("1,234.50", 1234.5), ("1'234", 1234.0),
    ("1500", None), ("12,345", None), ("12.5", None), ("", None), (None, None),
    ("1 234,50", None), ("1'234,50", None), ("12.50\n", None), ("0,99", 0.99),
])
def test_price_rules(spark, raw, expected):
    line = {"product_id": 1, "amount": 1, "price": raw, "currency": "€",
            "option": [{"option_label": "alloy", "value_label": "x", "value_id": "1"}]}
    ev = events(spark, [checkout_event("e1", [line])])
    got = checkout.normalize_prices(ev).collect()
    assert [(r.price_raw, r.sales_amount) for r in got] == [(raw, expected)]


def test_strict_prices_raise(spark):
    line = {"product_id": 1, "amount": 1, "price": "1 234,50", "currency": "€", "option": []}
    ev = events(spark, [checkout_event("e1", [line])])
    with pytest.raises(Exception):
        checkout.normalize_prices(ev, strict=True).collect()


@pytest.mark.parametrize("raw,name", [
    ("$", "US Dollar"), ("USD $", "US Dollar"), (" din.", "Unknown"), ("din.", "Unknown"),
    ("  ", "Unknown"), (None, "Unknown"), (" € ", "Euro"), ("EUR", "Unknown"), ("kr", "Scandinavian Krone"),
])
def test_currency_names(spark, raw, name):
    line = {"product_id": 1, "amount": 1, "price": "1.00", "currency": raw}
    ev = events(spark, [checkout_event("e1", [line])])
    got = checkout.name_currencies(ev).collect()
    assert [(r.currency_raw, r.currency_name) for r in got] == [(raw, name)]


def test_json_scalars_and_bad_carts(spark):
    odd = [{"product_id": {"a": 1}, "amount": "3", "price": [1], "currency": None},
           {"product_id": "7", "amount": "x", "price": "5.00"}]
    ev = events(spark, [checkout_event("e1", odd), checkout_event("e2", '[{"product_id": 1'),
                        checkout_event("e3", '{"product_id": 1}'), checkout_event("e4", None),
                        {"_id": "e5", "collection": "Checkout_success", "time_stamp": 1,
                         "cart_products": "[]"}])
    got = rows(checkout.explode_cart_lines(ev), "event_id", "product_id", "order_qty", "price_raw", "currency")
    assert got == sorted([("e1", None, 3, None, None), ("e1", "7", None, "5.00", None)], key=repr)
    assert checkout.filter_checkouts(ev).count() == 3


def test_rejected_reasons(spark):
    good = CART
    no_opts = [{"product_id": 1, "amount": 1, "price": "1.00", "option": []}]
    no_pid = [{"amount": 1, "price": "1.00", "option": [{"option_label": "alloy"}]}]
    ev = events(spark, [checkout_event("ok", good), checkout_event("a", None), checkout_event("b", "[oops"),
                        checkout_event("c", []), checkout_event("d", no_opts), checkout_event("e", no_pid),
                        checkout_event("e", no_pid)])
    got = rows(checkout.rejected_checkout_events(ev), "event_id", "reason")
    assert got == [("a", "no_cart"), ("b", "bad_json"), ("c", "empty_cart"), ("d", "no_options"),
                   ("e", "no_product")]



def _group(digits: str, sep: str) -> str:
    head = len(digits) % 3 or 3
    parts = [digits[:head]] + [digits[i:i + 3] for i in range(head, len(digits), 3)]
    return sep.join(parts)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=25))
def test_price_formats_round_trip(spark, cents_list):
    """A number written in each shop format reads back as itself."""
    raws, want = [], []
    for cents in cents_list:
        whole, frac = str(cents // 100), f"{cents % 100:02d}"
        for text in (f"{_group(whole, '.')},{frac}", f"{_group(whole, ',')}.{frac}",
                     f"{_group(whole, chr(39))}.{frac}", f"{whole},{frac}"):
            raws.append(text)
            want.append((text, cents / 100))
    line = [{"product_id": i, "amount": 1, "price": p, "currency": "€"} for i, p in enumerate(raws)]
    ev = events(spark, [checkout_event("e1", line)])
    got = {r.price_raw: r.sales_amount for r in checkout.normalize_prices(ev).collect()}
    for text, value in want:
        assert got[text] == pytest.approx(value, abs=1e-9), text
