"""Person register, anonymous release, purge and overdue post-tests against plain Python over the same rows."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from traintrack import schemas as S
from traintrack.operators import decode as C
from traintrack.operators import people as P
from traintrack.plans import extract, privacy, reports
from traintrack.sources.tables import Sources

FOLDERS = ["sf0.01", "odd"]
EARLY = dt.datetime.min


def digits(nrc):
    return re.sub("[^0-9]", "", nrc or "") or None


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_takes_each_value_from_the_latest_registration_that_has_it(spark, folder):
    source = data_dir(folder)
    person = {r.staffid: r.cluster_id for r in reports.staff_identity_clusters(spark, source).collect()}
    scores = defaultdict(list)
    for r in extract.posttest_score(spark, source).collect():
        if r.staffid in person:
            scores[person[r.staffid]].append(r.posttestscore)
    members = defaultdict(list)
    for r in Sources(spark, source).registration.collect():
        members[person[r.id]].append(r)
    got = {r.person_id: tuple(r)[1:] for r in reports.person_register(spark, source).collect()}
    want = {}
    for key, group in members.items():
        group.sort(key=lambda r: (r.reg_date or EARLY, r.id), reverse=True)
        name = lambda r: None if r.first_name is None or r.last_name is None else f"{r.first_name} {r.last_name}"
        fields = [name, lambda r: digits(r.nrc), *[lambda r, c=c: r[c] for c in ("sex", "age", "role", "education", "facility_id")]]
        latest = [next((f(r) for r in group if f(r) is not None and str(f(r)).strip(" \t")), None) for f in fields]
        dates = [r.reg_date for r in group if r.reg_date]
        kinds = {(r.training_type or "").strip(" \t").lower() for r in group} - {""}
        want[key] = (len(group), min(dates, default=None), max(dates, default=None), *latest, len(kinds), max(scores[key], default=None))
    assert got == want and any(v[0] > 1 for v in want.values())


def released_by_hand(rows, k):
    """Rounds of a release over whole rows; returns the released rows and how many were withheld."""
    left, out = [], []
    for r in rows:
        age = (r.age or "").strip(" ")
        decade = int(age) // 10 * 10 if re.fullmatch("[0-9]{1,3}", age) else None
        plain = [None if r[c] is None else r[c].strip(" ").lower() for c in ("sex", "job_role", "education")]
        band = None if decade is None else f"{decade}-{decade + 9}"
        scores = (r.pretestscore if r.pretestdate else None, r.posttestscore if r.posttestdate else None)
        left.append(((r.financialyear, r.isocode, plain[0], band, *plain[1:]), digits(r.nrc) or r.staffid, scores))
    for hidden in range(7):
        people = defaultdict(set)
        shown = lambda a: a[: 6 - hidden] + (None,) * hidden
        for a, person, _ in left:
            people[shown(a)].add(person)
        out += [(*shown(a), hidden, *scores) for a, _, scores in left if len(people[shown(a)]) >= k]
        left = [row for row in left if len(people[shown(row[0])]) < k]
    return out, len(left)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("k", [5, 40])
def test_release_hides_attributes_until_enough_people_share_them(spark, folder, k):
    source = data_dir(folder)
    want, _ = released_by_hand(Sources(spark, source).capacity_building.collect(), k)
    got = [tuple(r) for r in privacy.anonymous_release(spark, source, k=k).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({r[6] for r in got}) > 1


def test_too_few_people_release_nothing(spark, tmp_path):
    rows = Sources(spark, data_dir("sf0.001")).capacity_building.limit(3)
    store = lambda df, name: (df.write.parquet(f"{tmp_path}/{name}"), spark.read.parquet(f"{tmp_path}/{name}"))[1]
    assert P.anonymous_release(rows, 5, store).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_purge_leaves_all_others_as_they_are(spark, folder, tmp_path):
    s = Sources(spark, data_dir(folder))
    ids = {r.id for r in s.registration.select("id").collect()}
    decoded = C.curate(s.training_messages, ["msg_partition", "msg_timestamp"]).select(S.KEY, "msg_offset", "msg_timestamp").collect()
    gone = defaultdict(list)
    for m in decoded:
        if m.staffid is not None and m.staffid not in ids:
            gone[m.staffid].append(m)
    held = {r.staffid for r in s.capacity_building.select(S.KEY).collect()} - ids
    want = {k: (k in held, len(gone[k]), max((m.msg_timestamp for m in gone[k]), default=None)) for k in held | set(gone)}
    out = str(tmp_path / "purged")
    assert privacy.purged_tables(spark, out) is None
    got = {r.staffid: tuple(r)[1:] for r in privacy.purge(s.registration, s.capacity_building, s.training_messages, out).collect()}
    assert got == want and want

    target, raw_log = privacy.purged_tables(spark, out)
    dropped = {m.msg_offset for ms in gone.values() for m in ms}
    same = lambda a, b: sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert same(target.collect(), [r for r in s.capacity_building.collect() if r.staffid not in want])
    assert same(raw_log.collect(), [m for m in s.training_messages.collect() if m.msg_offset not in dropped])
    assert privacy.purge(s.registration, target, raw_log, str(tmp_path / "again")).count() == 0


def overdue_by_hand(pre, post, registered, days):
    latest = max(r.test_date for r in post if r.test_date)
    out, answers = set(), defaultdict(list)
    for r in post:
        if r.test_date:
            answers[r.id].append(r.test_date)
    for r in pre:
        if r.test_date and r.id in registered:
            due = r.test_date + dt.timedelta(days=days)
            if due < latest and not any(r.test_date <= q <= due for q in answers[r.id]):
                out.add((r.id, r.test_date, due))
    return out
