"""A plain sequential fold over desk requests, one request at a time, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt

import pandas as pd

CHANGE_COLUMNS = ["loan_id", "action", "user_id", "product_id", "old_status", "new_status", "changed_at"]


def fold(tables: dict[str, pd.DataFrame], kinds=None) -> dict[int, dict]:
    users = set(tables["users"]["id"].dropna().astype(int))
    stock = {int(r.id): (0 if pd.isna(r.stock) else int(r.stock)) for r in tables["products"].itertuples()}
    loans = {
        int(r.id): {"user": r.user_id, "product": r.product_id, "status": r.status}
        for r in tables["loans"].itertuples()
    }
    active = {}
    for r in tables["loans"].itertuples():
        if r.status == "active":
            active[r.user_id] = active.get(r.user_id, 0) + 1
    settings = tables["settings"]
    lim_rows = settings[(settings.setting_key == "max_loans_per_user") & (settings.setting_type == "integer")]
    limit = None
    for v in lim_rows.setting_value:
        t = str(v).strip()
        if t.lstrip("+-").isdigit():
            limit = int(t)
    m = int(tables["loans"]["id"].max())
    reqs = tables["desk_requests"].drop_duplicates(subset=["request_id"])
    if kinds:
        reqs = reqs[reqs.kind.isin(kinds)]
    reqs = reqs.sort_values(["ts", "request_id"])
    out = {}
    next_id = m
    for r in reqs.itertuples():
        rid = int(r.request_id)
        row = {"kind": r.kind, "decision": None, "loan_id": None, "stock_after": None, "product_id": None}
        if r.kind == "borrow":
            known = pd.notna(r.user_id) and pd.notna(r.product_id) and int(r.user_id) in users and int(r.product_id) in stock
            if not known:
                row["decision"] = "unknown"
                if pd.notna(r.product_id) and int(r.product_id) in stock:
                    row["stock_after"] = stock[int(r.product_id)]
            else:
                p, u = int(r.product_id), int(r.user_id)
                if stock[p] <= 0:
                    row["decision"] = "no_stock"
                elif limit is not None and active.get(u, 0) >= limit:
                    row["decision"] = "limit"
                else:
                    row["decision"] = "accepted"
                    stock[p] -= 1
                    active[u] = active.get(u, 0) + 1
                    next_id += 1
                    loans[next_id] = {"user": u, "product": p, "status": "active"}
                    row["loan_id"] = next_id
                    row["due_date"] = None if pd.isna(r.days) else r.ts + dt.timedelta(days=int(r.days))
                row["stock_after"] = stock[p]
        elif r.kind == "return":
            lid = None if pd.isna(r.loan_id) else int(r.loan_id)
            row["loan_id"] = lid
            if lid is None or lid not in loans:
                row["decision"] = "unknown"
            else:
                loan = loans[lid]
                p = None if pd.isna(loan["product"]) else int(loan["product"])
                row["product_id"] = p
                if loan["status"] != "active":
                    row["decision"] = "not_active"
                else:
                    row["decision"] = "accepted"
                    loan["status"] = "returned"
                    if p in stock:
                        stock[p] += 1
                    active[loan["user"]] = active.get(loan["user"], 0) - 1
                row["stock_after"] = stock.get(p) if p is not None else None
        elif r.kind == "adjust":
            if pd.isna(r.product_id) or int(r.product_id) not in stock or pd.isna(r.quantity):
                row["decision"] = "unknown"
                if pd.notna(r.product_id) and int(r.product_id) in stock:
                    row["stock_after"] = stock[int(r.product_id)]
            else:
                p, q = int(r.product_id), int(r.quantity)
                row["product_id"] = p
                if stock[p] + q < 0:
                    row["decision"] = "rejected"
                else:
                    row["decision"] = "applied"
                    stock[p] += q
                row["stock_after"] = stock[p]
        else:
            row["decision"] = "unknown"
        out[rid] = row
    return out


def fold_week(tables: dict[str, pd.DataFrame]) -> list[tuple]:
    """The status changes of loans when the requests are folded day by day, with a sweep at the end of each day."""
    tables = {n: t.copy() for n, t in tables.items()}
    requests, changes = tables["desk_requests"].drop_duplicates("request_id"), []
    for day, today in requests.groupby(requests.ts.dt.date):
        decided = fold({**tables, "desk_requests": today})
        loans, products = tables["loans"].set_index("id"), tables["products"].set_index("id")
        for r in today.sort_values(["ts", "request_id"]).itertuples():
            d = decided[r.request_id]
            if d["stock_after"] is not None:
                touched = d["product_id"] if r.kind == "return" else r.product_id
                products.loc[int(touched), "stock"] = d["stock_after"]
            if d["decision"] != "accepted":
                continue
            if r.kind == "borrow":
                due = None if pd.isna(r.days) else r.ts + pd.Timedelta(days=int(r.days))
                new = {"user_id": r.user_id, "product_id": r.product_id, "status": "active", "return_date": due}
                loans = pd.concat([loans, pd.DataFrame([new], index=[d["loan_id"]])])
                changes.append((d["loan_id"], "created", int(r.user_id), int(r.product_id), None, "active", r.ts))
            else:
                loan = loans.loc[d["loan_id"]]
                loans.loc[d["loan_id"], "status"] = "returned"
                changes.append((d["loan_id"], "returned", int(loan.user_id), int(loan.product_id), "active", "returned", r.ts))
        night = pd.Timestamp(day, tz="UTC") + pd.Timedelta(days=1)
        late = (loans.status == "active") & (pd.to_datetime(loans.return_date, utc=True) < night)
        for i, loan in loans[late].iterrows():
            changes.append((i, "overdue", int(loan.user_id), int(loan.product_id), "active", "overdue", night))
        loans.loc[late, "status"] = "overdue"
        tables["loans"], tables["products"] = loans.rename_axis("id").reset_index(), products.reset_index()
    return sorted(changes, key=str)
