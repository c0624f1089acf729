"""Small edge-case input tables. All rows are synthetic and many are intentionally malformed."""

import json


def make_log_line(
    timestamp="2025-03-03T10:00:00.000000Z",
    client="10.0.0.1:500",
    url="https://shop.example/v1/find.json?id=1",
    status="200",
    seconds="0.5",
    sent="10",
    balancer="edge",
):
    """Build a load balancer access log line."""
    return (
        f"{timestamp} {balancer} {client} 10.1.1.1:80 0.1 {seconds} 0.1 {status} 200 0 {sent} "
        f'"GET {url} HTTP/1.1"'
    )


def make_product(product_id="p1", price="80.5", size="M", quantity="2"):
    """Build a product list record with all fields populated."""
    return (
        f"ProductId={product_id},Price={price},TradeDiscount=10,MRP=100,Size={size},"
        f"CouponSaving=5,PromotionSaving=4.5,Quantity={quantity}"
    )


def make_product_list(*records):
    return "[{" + "},{".join(records) + "}]"


def make_order_line(
    order_id="o1",
    products=make_product_list(make_product()),
    updated_at="2025-03-01T00:00:00Z",
    **more,
):
    """Build a JSON line for the order feed."""
    fields = {
        "SessionId": "s1",
        "OrderId": order_id,
        "UpdatedAt": updated_at,
        "ListOfProduct": products,
    }
    return json.dumps({**fields, **more})


_DISCARDED_ITEMS_JSON = '{"scissor": 10, "paper": 20, "rock": 5}'
_SAMPLE_PRODUCT_LIST = make_product_list(
    *(make_product(product_id) for product_id in ("a", "b", "c", "a"))
)

TABLES = {
    "production_logs": [
        (
            "P1",
            "B1",
            '{"scissor": 100, "paper": 200, "rock": 50}',
            _DISCARDED_ITEMS_JSON,
        ),
        (
            "P1",
            "B1",
            '{"scissor": 100, "paper": 200, "rock": 50}',
            _DISCARDED_ITEMS_JSON,
        ),
        (
            "P2",
            "B1",
            "{'rock':+07, 'rock': 3}",
            '{"rock": 1, "paper": 2, "scissor": 3, "rock": 4}',
        ),
        (
            "P2",
            "B2",
            '{"paper": 0, "Rock": 9, " twine ": 4}',
            '{"a": 0, "b": 0, " twine ": 1}',
        ),
        ("P3", "B2", '{"rock": 5}', '{"scissor": 1, "paper": 1}'),
        ("P4", "B3", "{ }", "{}"),
        ("P5", "B4", None, _DISCARDED_ITEMS_JSON),
        ("P5", "B4", '{"rock": 1}', '{"rock": 1.5}'),
        ("P6", None, '{"scissor": 160}', '{"x": 23}'),
        ("P7", None, '{"rock": 2147483647, "rock": 2147483647}', _DISCARDED_ITEMS_JSON),
        (None, "B1", '{"rock": 10}', _DISCARDED_ITEMS_JSON),
        (None, "B5", '{"rock": 10}', _DISCARDED_ITEMS_JSON),
        ("", "", '{"": 4}', "{}"),
        (' "P8",\t𝐚\n', "B5", '{"rock": -4}', _DISCARDED_ITEMS_JSON),
    ],
    "invoices": [
        (1, "a01", '{"rock": 4, "paper": 6}', "B1"),
        (1, "a01", '{"rock": 4, "paper": 6}', "B1"),
        (1, "𝐚02", '{"rock": 1, "rock": 2}', "B5"),
        (2, "A03", "{ 'scissor' :  -3 }", "B1"),
        (3, "", '{"paper": 2147483647, "": 1}', ""),
        (4, None, '{"rock": 7}', "B1"),
        (5, " b", '{"rock": 7}', None),
        (6, "b01", '{"rock": 7}', "B9"),
        (7, "c01", '{"rock": 2147483648}', "B1"),
        (8, "c01", None, "B1"),
        (8, "c01", "{}", "B1"),
        (10, "d01", '{"paper": 2, "Rock": 1}', "B2"),
        (None, "a01", '{"rock": 9}', "B1"),
        (2**40, "ｚ", '{"paper": 1}', "B2"),
    ],
    "complaints": [
        *[(1, "rock")] * 3,
        *[(3, "paper")] * 2,
        *[(invoice_id, "rock") for invoice_id in (4, 5, 6, 7, 8, 9, None)],
        (1, "paper"),
        (1, "Rock"),
        (1, None),
        (2, "scissor"),
        (3, ""),
        (None, None),
        (2**40, "paper"),
    ],
    "access_log": [
        *[make_log_line()] * 3,
        make_log_line(url="/v2/add.json?id=1&id=2&&flag&x=a=b&=v", status="503"),
        make_log_line(
            "2025-03-03T10:30:00.000000Z", url="/v1/find.xml?next=/home?x", seconds="-1"
        ),
        make_log_line(
            "2025-03-03T11:00:00.000001Z", url="/health", status="-", sent="-"
        ),
        make_log_line("2025-03-03T23:59:59.999999Z", "10.0.0.2", "/?", balancer=""),
        make_log_line(
            "2025-03-04T00:00:00.000000Z", "10.0.0.2:1", "ping?é=ü", sent="2147483648"
        ),
        make_log_line(
            "2025-03-04T00:04:59.999999Z",
            ":1",
            "/a.b.c?id=3",
            status="599",
            seconds="+1",
        ),
        make_log_line("1969-12-31T23:59:59.500000Z", url="/last.stop"),
        make_log_line("2025-02-30T10:00:00.000000Z"),
        make_log_line("2025-03-03T10:00:00Z"),
        make_log_line(balancer="edge "),
        "2025-03-03T10:00:00.000000Z" + " x" * 11 + "   ",
        "too short",
        "",
    ],
    "order_feed": [
        *[make_order_line()] * 2,
        make_order_line(
            "o1",
            make_product_list(make_product("old"), make_product("older")),
            "2025-02-01T00:00:00Z",
        ),
        make_order_line(
            "o1", make_product_list("Quantity=1.5"), "2025-04-01T00:00:00Z"
        ),
        make_order_line("o2", make_product_list(make_product("x")), None),
        make_order_line("o2", make_product_list(make_product("y", price="1")), None),
        make_order_line("o3", None, Fee=1, Gift=True, Note=""),
        make_order_line("o4", "[{}]", Fee=2.5, Gift="no", Note=None),
        make_order_line("o5", "[]", Tags=["a"], Zone={"floor": 3}),
        make_order_line(
            "o6", make_product_list("ProductId=a,ProductId=b=c, Price=5,Colour=red")
        ),
        make_order_line("o7", make_product_list(make_product() + ",Note=")),
        make_order_line("o8"),
        make_order_line("o8", "[{},{}]", "2025-03-02T00:00:00Z"),
        make_order_line(9),
        make_order_line(None),
        *[make_order_line(f"basket{i}", _SAMPLE_PRODUCT_LIST) for i in range(5)],
        make_order_line()[:40],
        make_order_line("o9") + " and more",
        f"[{make_order_line()}]",
        "null",
        "",
    ],
    "rating_lines": [
        *[
            f"{user_id}\t{movie_id}\t{4 + user_id % 2}\t{movie_id}"
            for user_id in range(7)
            for movie_id in range(user_id + 1)
        ],
        *["1\t1\t2\t50", "01\t+1\t3\t50", "1\t1\t5\t40", "1\t1\t5\t40"],
        f"{2**63 - 1}\t{-(2**63)}\t1\t-5\tmobile",
        f"{2**63}\t1\t1\t1",
        *[
            "guest\t1\t4\t1",
            "1\t2\t 4\t1",
            "1\t2\t3.5\t1",
            "1\t2\t\t1",
            "1\t2\t\t",
            "1\t2\t5",
            "1,2,3,4",
            "",
        ],
    ],
    "people_lines": [
        *[
            "1,Ana,13,5",
            "1,Ana,13,5",
            "1,Ana,19,2,extra",
            "2,,017,0",
            '3,"Zoë",-4,+1',
            "4, Bo ,20,7",
        ],
        *[
            "5,Cy,12,1",
            "6,Di, 17,1",
            "7,Ed,17.0,1",
            '8,"F, G",15,1',
            "9,Hu,15,",
            "id,name,age,friends",
            "",
        ],
    ],
    "site_visits": [
        *[(1, "2025-01-01", 10)] * 3,
        (1, "2025-01-01", None),
        (1, "2025-01-07", -1),
        (1, "2025-01-08", 2147483647),
        (1, None, None),
        (2, None, None),
        (2, "", 4),
        (2, "2025-1-7", 6),
        (2, "2025-02-30", 8),
        (2, "2025-01-07", 1440),
        (3, "2024-12-31", None),
        (4, "2025/01/07", 3),
        (99, "2025-02-01", 5),
        (None, "2025-01-07", 7),
        (None, None, None),
    ],
    "books": [("B1", "crime"), ("B2", "Crime"), ("B3", None), ("B4", "poetry ")],
    "book_customers": [
        ("C1", "1X", 30, "Alder", "F"),
        ("C11", "X", None, "ALDER", None),
        ("C2", None, 0, None, "M"),
        ("C3", "", 999, "Alder", "F"),
        ("C4", "Idle", 40, "Birch", "M"),
    ],
    "book_addresses": [
        *[("C11X", "1 Oak Row")] * 2,
        ("C11X", None),
        ("C3", ""),
        ("C2", "2 Elm Row"),
        (None, "3 Ash Row"),
    ],
    "book_purchases": [
        *[(2020, "C1", "B1", "north", 2147483647)] * 5,
        (2020, "C1", "B2", None, None),
        (20, "C11", "B3", "north", -5),
        (20, "C3", "B1", "north", 5),
        (None, "C3", "B4", "south", 0),
        (2021, "C2", "B1", "north", None),
        (2021, "C1", "B9", "north", 1),
        (2021, "c1", "B3", "north", 1),
        (None, None, None, None, None),
    ],
    "documents": [
        (1, "abbcccb"),
        (2, ""),
        (3, None),
        (4, "𝐚𝐚𝐚\n\n x"),
        (5, "xyxyyxyx"),
    ],
}
