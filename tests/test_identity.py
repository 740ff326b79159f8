"""Identity linking against brute-force versions in plain Python."""

from tests.conftest import data_dir
from traintrack.operators import identity as I
from traintrack.operators.components import connected_components
from traintrack.sources.tables import Sources


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_on_made_up_names(spark):
    # Made-up registrations: typing variants of one name at one facility, plus decoys.
    rows = [
        (1, "Ann", "Lee", 5), (2, "Anne", "Lee", 5), (3, "Ana", "Lee", 5), (4, "ann ", "LEE", 5),
        (5, "Bnn", "Lee", 5), (6, "Ann", "Lee", 6), (7, "Anna", "Lee", None), (8, "", "Lee", 5),
        (9, "Zoë", "Ng", 5), (10, "Zoe", "Ng", 5), (11, "A", "Lee", 5), (12, "B", "Lee", 5),
    ]
    df = spark.createDataFrame(rows, "id bigint, first_name string, last_name string, facility_id bigint")
    got = sorted((r.id_a, r.id_b) for r in I.near_duplicate_names(df).collect())
    norm = [(i, f.strip().lower(), l.strip().lower(), fac) for i, f, l, fac in rows]
    want = sorted(
        (a[0], b[0])
        for a in norm
        for b in norm
        if a[0] < b[0] and a[3] is not None and a[3] == b[3] and a[2] == b[2] and a[1] and b[1] and levenshtein(a[1], b[1]) == 1
    )
    assert got == want and want


def test_clusters_match_union_find(spark):
    reg = Sources(spark, data_dir("odd")).registration
    got = {r.staffid: (r.cluster_id, r.cluster_size) for r in I.identity_clusters(reg).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in I.identity_links(reg).collect():
        find(r.id)
        if r.link in owner:
            a, b = find(owner[r.link]), find(r.id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[r.link] = r.id
    ids = [r.id for r in reg.select("id").collect()]
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {}
    for group in members.values():
        for i in group:
            want[i] = (min(group), len(group))
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_long_chains_and_great_ids_are_one_component(spark):
    start = 2**61
    edges = spark.range(3000).selectExpr(f"id + {start} AS a", f"id + {start + 1} AS b")
    got = connected_components(edges).collect()
    assert len(got) == 3001 and {r.component for r in got} == {start}
