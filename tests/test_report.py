"""The search report on sessions whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from searchtrail.config import Tracking, TrafficRules
from searchtrail.operators.records import session_term_stats
from searchtrail.operators.report import (
    flatten_report,
    search_kpis,
    summarize_sessions,
    visitor_day_rollup,
)
from searchtrail.operators.searches import search_hits
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.schemas import REPORT_SCHEMA
from tests.builders import (
    RULES,
    purchase_hit,
    click,
    make_df,
    hit,
    results_page_hit,
    product,
    search,
    session,
)
from tests.compare import assert_rows
from tests.messy import generate_messy_sessions

DAY, NEXT_DAY = "20171220", "20171221"

# The seven sample sessions of FIXTURES.md §3 in short form, by visitor, date and declared total.
SAMPLE_SESSIONS = {
    ("1", DAY, 100): [
        *(
            hit(),
            results_page_hit("fake+search", "sku0", "sku1"),
            click("fake+search", "sku0"),
        ),
        purchase_hit("sku0-000", 100),
    ],
    ("2", DAY, None): [
        hit(),
        search("search string"),
        results_page_hit("search+string", ""),
    ],
    ("2", DAY, None, "second visit"): [
        *(hit(), search("search string"), results_page_hit("search+string", "")),
        click("search+string", "sku0"),
        *(search("search another string"), click("search+another+string", "sku0")),
    ],
    ("3", DAY, 200): [
        *(hit(), search("search string"), click("search+string", "sku0")),
        purchase_hit("sku0-000", 100, quantity=2),
    ],
    ("4", DAY, 100): [
        *(
            hit(),
            search("Sêãrchí CrÃzĩ Éstrìng"),
            click("Sêãrchí CrÃzĩ Éstrìng", "sku0"),
        ),
        click("Searchi%20Crazi%20Estring&sort=discount", "sku0"),
        *(search("Searchi crÃzĩ Éstrìng"), click("Searchi%20crazi%20Estring", "sku0")),
        purchase_hit("sku0-000", 100),
    ],
    ("4", DAY, 100, "second visit"): [
        *(
            hit(),
            search("Seãrchí Crazĩ estrìng"),
            click("Searchi%20Crazi%20estring", "sku1"),
        ),
        *(search("search other string"), click("search%20other%20string", "sku0")),
        *(purchase_hit("sku0-000", 100), purchase_hit("sku1-000", 150)),
    ],
    ("4", NEXT_DAY, 100): [
        search("Seãrchí Crazĩ estrìng"),
        click("Seãrchí Crazĩ estrìng", "sku0"),
    ],
}


def test_sample_report(spark):
    sessions = [
        session(*hits, visitor=visitor, date=date, total=total)
        for (visitor, date, total, *_), hits in SAMPLE_SESSIONS.items()
    ]
    report = search_kpis(make_df(spark, sessions))
    terms_2 = [
        ("search-another-string", 1, 1, None, 1),
        ("search-string", 2, 1, None, 1),
    ]
    terms_3 = [("search-string", 1, 1, 200, None)]
    terms_4 = [
        ("search-other-string", 1, 1, 100, None),
        ("searchi-crazi-estring", 2, 2, 250, None),
    ]
    terms_next = [("searchi-crazi-estring", 1, 1, None, 1)]
    assert report.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert_rows(
        report,
        [
            (DAY, 100, ([], None, None, None, None, 1, None, None)),
            (DAY, None, (terms_2, 1, None, None, None, None, None, None)),
            (DAY, 200, (terms_3, 1, 1, 200, 200, 1, 1, 1)),
            (DAY, 200, (terms_4, 1, 1, 200, 350, 1, 1, 3)),
            (NEXT_DAY, 100, (terms_next, 1, None, 100, None, 1, 1, None)),
        ],
    )


# Each rule's hits, and its records as (search, click, net_revenue, bounce).
RULE_CASES = {
    "a term counts once per session": (
        [search("red"), click("red", "A"), search("RED!"), click("RED!", "B"), hit()],
        [("red", 1, None, None)],
    ),
    "the first product of a hit gets its click": (
        [
            search("red"),
            hit("/?q=red", [product("A"), product("B", True)]),
            purchase_hit("B-1", 10),
        ],
        [("red", 1, None, None)],
    ),
    "a purchase before the click counts": (
        [purchase_hit("A-1", 10), search("red"), click("red", "A"), hit()],
        [("red", 1, 10, None)],
    ),
    "a product clicked under two terms earns for both": (
        [
            search("red"),
            click("red", "A"),
            search("hat"),
            click("hat", "A"),
            purchase_hit("A-1", 10),
        ],
        [("red", 1, 10, None), ("hat", 1, 10, None)],
    ),
    "a clicked variant is not rolled up": (
        [search("red"), click("red", "A-1"), purchase_hit("A-1", 10)],
        [("red", 1, None, None)],
    ),
    "one hit can be click and exit": (
        [search("red"), click("red", "A")],
        [("red", 1, None, 1)],
    ),
    "the search event's own page is tested": (
        [search("out", "/checkout")],
        [("out", 0, None, 1)],
    ),
    "a results URL alone is no search": (
        [results_page_hit("red", "A"), click("red", "A")],
        [],
    ),
    "the category is matched exactly": ([hit(category="Search", label="red")], []),
    "a search without a label ends the previous one": (
        [search("red"), search(None), click("red", "A")],
        [("red", 0, None, None)],
    ),
    "an empty slug is a term": ([search("???"), hit()], [("", 0, None, None)]),
    "hit numbers decide the order": (
        [click("red", "A", number=2), hit(number=3), search("red", number=1)],
        [("red", 1, None, None)],
    ),
    "a hit tied with a search belongs to it": (
        [click("red", "A", number=1), search("red", number=1)],
        [("red", 1, None, 1)],
    ),
    "of tied searches the earliest in the array counts": (
        [search("red", number=1), search("hat", number=1)],
        [("red", 0, None, None)],
    ),
    "a hit without a number is never the exit": (
        [search("red", number=None), results_page_hit("red", "A", number=None)],
        [("red", 0, None, None)],
    ),
}


@pytest.fixture(scope="module")
def rule_records(spark):
    sessions = [session(*hits, visitor=rule) for rule, (hits, _) in RULE_CASES.items()]
    return session_term_stats(make_df(spark, sessions)).collect()


@pytest.mark.parametrize("rule", RULE_CASES)
def test_record_rule(rule_records, rule):
    own = [row for row in rule_records if row.fullvisitorid == rule]
    assert_rows(
        [(r.search, r.click, r.net_revenue, r.bounce) for r in own], RULE_CASES[rule][1]
    )


def test_revenue_is_never_attributed_across_sessions(spark):
    sessions = [
        session(search("red"), click("red", "A")),
        session(purchase_hit("A-1", 10), total=10),
    ]
    results = search_kpis(make_df(spark, sessions)).first().results
    assert (results.search_rvn, results.u_search_conversion) == (10, 1)
    assert results.net_search_rvn is None


def test_net_clicks_are_judged_per_session_and_copies_count_again(spark):
    looking = session(search("red"), click("red", "A"), hit())
    buying = session(
        search("red"),
        click("red", "A"),
        search("hat"),
        purchase_hit("A-1", 10),
        total=10,
    )
    row = search_kpis(make_df(spark, [looking, buying, buying])).first()
    assert row.results.search_data == [
        ("hat", 2, 0, None, None),
        ("red", 3, 3, 20, None),
    ]
    assert (row.user_revenue, row.results.net_clicks) == (20, 2)


def test_visitors_who_behave_alike_give_identical_rows(spark):
    sessions = make_df(
        spark, [session(search("red"), visitor=visitor) for visitor in "ab"]
    )
    one, other = search_kpis(sessions).collect()
    assert one == other
    assert_rows(
        search_kpis(sessions, keep_visitor=True).select("fullvisitorid"),
        [("a",), ("b",)],
    )


def test_tied_searches_skip_a_segment_number(spark):
    hits = [
        search("a", number=1),
        search("b", number=1),
        hit(number=2),
        search("c", number=3),
    ]
    marked = search_hits(make_df(spark, [session(hit(number=0), *hits)]))
    assert_rows(
        marked.select("hit_number", "segment", "search"),
        [(1, 2, "a"), (1, 2, "a"), (2, 2, "a"), (3, 3, "c")],
    )


def test_tracking_codes_are_parameters(spark):
    order = hit(products=[product("A-1", quantity=1, price=10)], action="order")
    sessions = make_df(
        spark, [session(hit(category="find", label="red"), click("red", "A"), order)]
    )
    tracking = Tracking(search_category="find", purchase_action="order")
    assert search_kpis(sessions, tracking).first().results.net_search_rvn == 10
    assert search_kpis(sessions).first().results.search_data == []


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (RULES, {"one good host"}),
        (TrafficRules(RULES.hostname, "OFFICE"), {"one good host", "staff"}),
        (TrafficRules("", "d'office"), {"one good host", "staff", "other host"}),
        (TrafficRules(RULES.hostname, ""), set()),
    ],
)
def test_traffic_rules(spark, rules, kept):
    sessions = [
        session(hit(host="cdn.test"), hit(), hit(host=None), visitor="one good host"),
        session(hit(host="cdn.test"), visitor="other host"),
        session(hit(host=None), visitor="unknown host"),
        session(visitor="no hits"),
        session(hit(), network="Office ISP", visitor="staff"),
        session(hit(), network=None, visitor="unknown network"),
    ]
    passed = eligible_sessions(make_df(spark, sessions), rules).collect()
    assert {row.fullvisitorid for row in passed} == kept


def test_report_laws_hold_on_messy_sessions(spark):
    sessions = make_df(spark, generate_messy_sessions(300))
    flat = flatten_report(search_kpis(sessions.repartition(5), keep_visitor=True))
    rows = flat.collect()
    assert_rows(
        rows, visitor_day_rollup(summarize_sessions(sessions)).select(flat.columns)
    )

    declared = sessions.agg(F.sum("totals.totalTransactionRevenue") / 1e6).first()[0]
    assert sum(row.user_revenue or 0 for row in rows) == declared
    entries = [entry for row in rows for entry in row.search_data]
    assert entries and all(max(e.clicks, e.bounce or 0) <= e.freq for e in entries)


def test_a_session_of_many_thousand_hits_is_summarized_whole(spark):
    count = 10_000
    hits = [h for n in range(count) for h in (search(f"t{n}"), click(f"t{n}", f"P{n}"))]
    results = (
        search_kpis(make_df(spark, [session(*hits, purchase_hit("P7-1", 5))]))
        .first()
        .results
    )
    assert (len(results.search_data), results.net_search_rvn) == (count, 5)
