"""Edge rows on small hand-built tables: each branch of the reports with literal expected values.

Names, e-mails and paths below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendlake.functions.calc import pct, ratio
from lendlake.operators import lookups, reports
from lendlake.sources.tables import SCHEMAS, Db
from lendlake.streaming.counters import reading_counters

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def db_of(spark, **tables) -> Db:
    return Db(**{name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]
    assert df.select(pct(F.lit(1), F.lit(8))).first()[0] == 12.5


def test_user_segments_edges(spark):
    users = [
        {"id": 1, "full_name": "Ana", "role": "student"},
        {"id": 2, "full_name": "Beto", "role": "student"},
        {"id": 3, "full_name": "Caro", "role": "student"},
        {"id": 9, "full_name": "Admin", "role": "admin"},
    ]
    products = [{"id": 10, "name": "Laptop", "category": "Computo", "stock": 1, "qr_code": "q1"}]
    loans = [
        {"id": 100, "user_id": 2, "product_id": 10, "loan_date": ts("2025-01-01 10:00"), "status": "returned"},
        {"id": 101, "user_id": 2, "product_id": 10, "loan_date": ts("2025-01-01 15:00"), "status": "overdue"},
    ] + [
        {"id": 200 + i, "user_id": 3, "product_id": 99, "loan_date": ts("2025-01-01 10:00") + dt.timedelta(days=i),
         "status": "returned"}
        for i in range(10)
    ]
    rows = {r.id: r for r in reports.user_segments(db_of(spark, users=users, products=products, loans=loans)).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].segment, rows[1].total_loans, rows[1].span_days, rows[1].monthly_rate) == ("never", 0, None, None)
    assert (rows[2].segment, rows[2].span_days, rows[2].monthly_rate, rows[2].overdue_loans) == ("occasional", 0, 0.0, 1)
    assert rows[3].segment == "frequent" and rows[3].distinct_categories == 0
    assert rows[3].monthly_rate == 33.33


def test_abc_ties_and_exact_thresholds(spark):
    products = [
        {"id": i, "name": f"p{i}", "category": c, "stock": 1, "qr_code": f"q{i}", "is_active": True}
        for i, c in enumerate(["A", "B", "C", "D", "E"], start=1)
    ]
    counts = {1: 40, 2: 40, 3: 15, 4: 5, 5: 0}
    loans, lid = [], 0
    for pid, n in counts.items():
        for _ in range(n):
            lid += 1
            loans.append({"id": lid, "user_id": 1, "product_id": pid, "loan_date": ts("2025-01-01 10:00")})
    got = {r.category: r for r in reports.abc_categories(db_of(spark, products=products, loans=loans)).collect()}
    assert got["A"].cum_loan_pct == got["B"].cum_loan_pct == 80.0
    assert got["A"].abc_class == got["B"].abc_class == "A"
    assert (got["C"].cum_loan_pct, got["C"].abc_class) == (95.0, "B")
    assert (got["D"].cum_loan_pct, got["D"].abc_class) == (100.0, "C")
    assert got["A"].total_stock == 40 and got["E"].total_stock == 1
    fixed = {r.category: r for r in reports.abc_categories(db_of(spark, products=products, loans=loans), True).collect()}
    assert fixed["A"].total_stock == 1


def test_abc_with_no_loans_is_class_c(spark):
    products = [{"id": 1, "name": "p", "category": "A", "stock": 2, "qr_code": "q", "is_active": True}]
    (row,) = reports.abc_categories(db_of(spark, products=products)).collect()
    assert (row.loan_count, row.cum_loan_pct, row.abc_class) == (0, None, "C")


def test_loans_between_counts_last_day_only_at_midnight(spark):
    loans = [
        {"id": 1, "user_id": 1, "product_id": 1, "loan_date": ts("2025-06-30 00:00")},
        {"id": 2, "user_id": 1, "product_id": 1, "loan_date": ts("2025-06-30 08:00")},
        {"id": 3, "user_id": 1, "product_id": 1, "loan_date": ts("2025-06-01 00:00")},
        {"id": 4, "user_id": 1, "product_id": 1, "loan_date": ts("2025-05-31 23:59")},
    ]
    got = [r.id for r in lookups.loans_between(db_of(spark, loans=loans), "2025-06-01", "2025-06-30").collect()]
    assert got == [1, 3]


def test_due_states_and_days_left(spark):
    users = [{"id": 1, "full_name": "Ana", "role": "student"}]
    products = [{"id": 1, "name": "p", "category": "A", "stock": 1, "qr_code": "q"}]
    base = {"user_id": 1, "product_id": 1, "loan_date": ts("2025-12-20 10:00"), "status": "active"}
    loans = [
        {**base, "id": 1, "return_date": ts("2025-12-31 23:00")},
        {**base, "id": 2, "return_date": ts("2026-01-02 09:00")},
        {**base, "id": 3, "return_date": ts("2026-01-03 09:00")},
        {**base, "id": 4, "return_date": ts("2025-12-30 09:00")},
        {**base, "id": 5, "return_date": None},
    ]
    got = {r.id: (r.days_left, r.due_state) for r in
           lookups.active_loans_due(db_of(spark, users=users, products=products, loans=loans), "2025-12-31 18:00").collect()}
    assert got == {1: (0, "due_soon"), 2: (2, "due_soon"), 3: (3, "ok"), 4: (-1, "expired"), 5: (None, "ok")}


def test_reading_counters_edges(spark):
    def ev(seq, kind, path=None, ext=None, device="d1"):
        return {"device": device, "ts": ts("2025-05-01 10:00"), "seq": seq, "kind": kind, "path": path, "extension": ext}

    events = [
        ev(1, "read", "/a.pdf"),                      # read before any upload: pending stays 0
        ev(2, "upload", "/b.PDF", "PDF"),
        ev(3, "upload", "/c.jpg", "jpg"),             # not a PDF
        ev(4, "read", "/b.PDF"),
        ev(5, "read", "/b.PDF"),                      # same path again: nothing
        ev(6, "upload", "/x.pdf", "pdf"),
        ev(6, "upload", "/x.pdf", "pdf"),             # delivered twice
        ev(1, "upload", "/y.pdf", "pdf", device="d2"),
        ev(2, "reset", device="d2"),
        ev(3, "read", "/y.pdf", device="d2"),         # after reset the path counts again
        ev(4, "upload", "/z.pdf", None, device="d2"),
    ]
    got = {r.device: (r.uploaded, r.pending, r.read) for r in
           reading_counters(frame(spark, "reading_events", events)).collect()}
    assert got == {"d1": (2, 1, 2), "d2": (0, 0, 1)}
    got_small_blocks = {r.device: (r.uploaded, r.pending, r.read) for r in
                        reading_counters(frame(spark, "reading_events", events), block=2).collect()}
    assert got_small_blocks == got


def test_search_ignores_case_and_accents(spark):
    products = [
        {"id": 1, "name": "Portátil Norte", "category": "Computo", "stock": 1, "qr_code": "a", "is_active": True},
        {"id": 2, "name": "Cámara", "description": "PORTATIL de repuesto", "category": "AudioVideo", "stock": 1,
         "qr_code": "b", "is_active": True},
        {"id": 3, "name": "portatil viejo", "category": "Computo", "stock": 1, "qr_code": "c", "is_active": False},
        {"id": 4, "name": "Mesa", "description": None, "category": "Computo", "stock": 1, "qr_code": "d",
         "is_active": True},
    ]
    db = db_of(spark, products=products)
    for term in ("portatil", "PORTÁTIL", "Portatil"):
        assert sorted(r.id for r in lookups.product_search(db, term).collect()) == [1, 2]
    assert sorted(r.id for r in lookups.product_search(db, "").collect()) == [1, 2, 4]


def test_empty_tables_give_null_ratios(spark):
    db = db_of(spark)
    kpis = {r.metric: r.value for r in reports.efficiency_kpis(db, "2025-12-31 18:00").collect()}
    assert kpis == {"utilization": None, "on_time_return_rate": None, "idle_products_30d": "0",
                    "active_borrowers_30d": "0", "active_stock_share": None}
    assert reports.usage_calendar(db).collect()[0].share is None
    assert {r.role for r in reports.role_share(db).collect()} == set()


def test_top_products_month_edges(spark):
    products = [
        {"id": 1, "name": "a", "category": "A", "stock": 0, "qr_code": "q1", "is_active": True},
        {"id": 2, "name": "b", "category": "A", "stock": None, "qr_code": "q2", "is_active": True},
        {"id": 3, "name": "c", "category": "A", "stock": 3, "qr_code": "q3", "is_active": True},
        {"id": 4, "name": "d", "category": "A", "stock": 3, "qr_code": "q4", "is_active": False},
    ]
    dates = {1: ["2025-12-01 00:00", "2025-11-30 23:59"], 2: ["2025-12-31 23:00"], 3: ["2025-11-05 10:00"],
             4: ["2025-12-02 10:00"]}
    loans = [
        {"id": 10 * pid + i, "user_id": 1, "product_id": pid, "loan_date": ts(d)}
        for pid, ds in dates.items() for i, d in enumerate(ds)
    ]
    got = {r.id: (r.loans_this_month, r.loans_prev_month, r.usage_rate) for r in
           reports.top_products_month(db_of(spark, products=products, loans=loans), "2025-12-31 18:00").collect()}
    assert got == {1: (1, 1, 100.0), 2: (1, 0, None)}
