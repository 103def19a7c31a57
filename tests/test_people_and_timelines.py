"""Merged accounts, confirmed reservations, chances of late returns, and looking back within large groups."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from lendlake.operators.accounts import USER_REFERENCES, merge_duplicate_users
from lendlake.operators.lateness import predict_late_returns
from lendlake.operators.timelines import penalty_periods
from lendlake.plans import jobs, standard
from lendlake.sources.store import write_version
from lendlake.sources.tables import load_current_db, load_db

from conftest import data_dir

AS_OF, SPLIT = "2025-12-31 18:00:00", "2025-10-01 00:00:00"


def test_merged_accounts_leave_no_reference_and_nothing_to_merge(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.01"))
    # Made-up sharing: a chain over e-mails and student codes, in other letters and with a trailing space.
    users = db.users.withColumn("email", F.expr("case id when 5 then 'Ána@x.org ' when 9 then 'ana@X.org' else email end"))
    users = users.withColumn("student_code", F.expr("case id when 9 then 'c1' when 12 then 'C1' when 13 then ' ' else student_code end"))
    db = db.replace(users=users)
    people = {r.user_id: r for r in jobs.run_merge_duplicate_users(db, scratch_dir).collect()}
    assert [(people[i].kept_id, people[i].accounts) for i in (5, 9, 12)] == [(5, 3)] * 3
    after = load_current_db(spark, data_dir("sf0.01"), scratch_dir)
    assert merge_duplicate_users(after).count() == 0
    gone = [i for i, r in people.items() if r.kept_id != i]
    assert after.users.count() == users.count() - len(gone)
    for table, columns in USER_REFERENCES.items():
        assert getattr(after, table).count() == getattr(db, table).count()
        for column in columns:
            assert getattr(after, table).where(F.col(column).isin(gone)).count() == 0


def test_confirmed_reservations_are_written_and_told(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.01"))
    # The newest reservations are made pending for three products with one unit each, so that most have to wait.
    status = F.when(F.col("reservation_date") > "2025-12-30 18:00:00", "pending").when(
        F.col("status") != "confirmed", F.col("status")
    ).otherwise("cancelled")
    reservations = db.reservations.withColumn("status", status).withColumn("product_id", F.col("product_id") % 3 + 1)
    write_version(reservations, scratch_dir, "reservations")
    write_version(db.products.withColumn("stock", F.lit(1)), scratch_dir, "products")
    db = load_current_db(spark, data_dir("sf0.01"), scratch_dir)
    before = {r.id: r.status for r in db.reservations.collect()}
    decisions = {r.id: r.decision for r in jobs.run_confirm_reservations(db, AS_OF, scratch_dir).collect()}
    assert {"expired", "confirmed", "waiting"} <= set(decisions.values())
    after = load_current_db(spark, data_dir("sf0.01"), scratch_dir)
    status_of = {"waiting": "pending", "unknown": "pending"}
    want = before | {i: status_of.get(d, d) for i, d in decisions.items()}
    assert {r.id: r.status for r in after.reservations.collect()} == want
    told = after.notifications.join(db.notifications, "id", "left_anti").select("related_id").collect()
    assert sorted(r.related_id for r in told) == sorted(i for i, d in decisions.items() if d == "confirmed")


def test_chance_of_late_return(spark):
    db = load_db(spark, data_dir("sf0.01"))
    got = predict_late_returns(db, AS_OF, SPLIT).toPandas()
    past = db.loans.where(F.col("loan_date") < SPLIT).where("actual_return_date is not null and return_date is not null")
    share = past.agg(F.avg((F.col("actual_return_date") > F.col("return_date")).cast("int"))).first()[0]
    known = got.dropna(subset=["late"])
    loss = lambda late, p: -math.log(p if late else 1 - p)
    model = sum(loss(r.late, r.late_probability) for r in known.itertuples())
    assert model <= 1.05 * sum(loss(late, share) for late in known.late)
    # Had exactly the loans for one day been late, the model would say so.
    short = F.col("return_date") <= F.col("loan_date") + F.expr("INTERVAL 24 HOURS")
    back = F.when(short, F.col("return_date") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("return_date"))
    told = predict_late_returns(db.replace(loans=db.loans.withColumn("actual_return_date", back)), AS_OF, SPLIT)
    rows = told.join(db.loans.select(F.col("id").alias("loan_id"), short.alias("short")), "loan_id").collect()
    assert all((r.late_probability > 0.5) == r.short for r in rows) and any(r.short for r in rows)
    nobody = predict_late_returns(db, AS_OF, "2000-01-01")
    assert nobody.count() > 0 and nobody.where("late_probability is not null").count() == 0


def test_no_penalty_without_setting(spark):
    db = load_db(spark, data_dir("sf0.01"))
    assert penalty_periods(db.replace(settings=db.settings.where("setting_key <> 'overdue_penalty_days'"))).count() == 0


def test_user_risk_against_pandas(spark):
    db = load_db(spark, data_dir("sf0.01"))
    got = standard.user_risk(spark, data_dir("sf0.01")).toPandas().set_index("id").sort_index()
    loans, users = db.loans.toPandas(), db.users.toPandas()
    day = lambda c: loans[c].dt.floor("D")
    loans["days"] = (day("actual_return_date") - day("return_date")).dt.days
    loans["late"] = loans.days.where(loans.actual_return_date > loans.return_date, 0)
    loans["late_now"] = (loans.status == "active") & (loans.return_date < pd.Timestamp(AS_OF[:10]))
    of = loans[loans.user_id.isin(users[users.role == "student"].id)].groupby("user_id")
    assert got.index.tolist() == sorted(of.groups)
    assert got.total_loans.tolist() == of.size().tolist()
    overdue = of.status.agg(lambda s: (s == "overdue").sum())
    assert got.overdue_loans.tolist() == overdue.tolist()
    assert got.currently_late.tolist() == of.late_now.sum().tolist()
    assert got.max_days_late.fillna(-99).tolist() == of.days.max().fillna(-99).tolist()
    assert (got.avg_days_late - of.late.mean()).abs().max() < 1e-9
    assert got.risk.tolist() == ["high" if n >= 3 else "moderate" if n else "low" for n in overdue]


def test_approximate_top_categories_stay_close(spark):
    exact = standard.top_categories(spark, data_dir("sf0.01")).toPandas()
    close = standard.top_categories_approx(spark, data_dir("sf0.01")).toPandas()
    assert exact[["category", "loan_count"]].equals(close[["category", "loan_count"]])
    assert ((exact.unique_users - close.unique_users_est).abs() <= 0.03 * exact.unique_users).all()
