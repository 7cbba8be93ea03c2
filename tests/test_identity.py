"""Identity components against a brute-force union-find over the same rows."""

import re

import pytest

from almacen.plans import customers
from almacen.sources.catalog import RawCatalog


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = email.strip(" \t\n\x0b\f\r").lower()
            if e and e.count("@") == 1:
                keys.append("e:" + e)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 8:
                keys.append("p:" + digits[-8:])
        for k in keys:
            if k in owners:
                union(owners[k], cid)
            else:
                owners[k] = cid
    comps = {c: find(c) for c in parent}
    sizes = {}
    for root in comps.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {c: (root, sizes[root]) for c, root in comps.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = RawCatalog.from_folder(spark, folder, ["shopper"])
    rows = [tuple(r) for r in raw["shopper"].select("customer_id", "email", "phone").collect()]
    want = brute_force(rows)
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in customers.customer_identity_components(raw).collect()}
    assert got == want


def test_chain_links_transitively(spark):
    # Made-up customers for this test: 1 and 2 share an email, 2 and 3 a phone, 4 stands alone.
    df = spark.createDataFrame(
        [(1, "A@x.com ", "111-22223333", "a", "b", "A", None),
         (2, "a@x.com", "999-88887777", "a", "b", "A", None),
         (3, None, "(0) 8888 7777", "a", "b", "A", None),
         (4, "bad@@x", "12", "a", "b", "A", None)],
        "customer_id bigint, email string, phone string, first_name string, last_name string, status string, "
        "created_at timestamp_ntz",
    )
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in customers.customer_identity_components(RawCatalog({"shopper": df})).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
