"""Compaction, retention, keyword candidates and label suggestions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from content_triage.operators import candidates
from content_triage.operators.classify import rule_list
from content_triage.operators.taxonomy import rules_of_current
from content_triage.plans import dataset, jobs, maintenance
from content_triage.schemas import ARTICLES
from content_triage.sources.tables import current_snapshot, partition_folders


def stored_rows(spark, table):
    return Counter(map(tuple, jobs.read_articles(spark, table).collect()))


@pytest.fixture()
def crowded(spark, tmp_tables):
    """A table where several deliveries added to one day."""
    table = f"{tmp_tables}/articles"
    for n in range(3):
        rows = [(f"{n}.{i}", "text", "s", "May 1, 2017") for i in range(20)] + [(f"{n}", "x", "s", f"May {n + 2}, 2017"), (f"{n}", "no date", None, None)]
        jobs.store_articles(spark.createDataFrame(rows, ARTICLES), table)
    return table


def test_compaction_keeps_rows_and_is_done_once(spark, crowded):
    before, folders = stored_rows(spark, crowded), set(partition_folders(spark, crowded))
    assert len(maintenance.compact_articles(spark, crowded)) == 2
    assert {r.files for r in maintenance.data_files(spark, crowded).collect()} == {1}
    assert stored_rows(spark, crowded) == before
    assert len(folders & set(partition_folders(spark, crowded))) == 3

    snapshot = current_snapshot(spark, crowded)
    assert maintenance.compact_articles(spark, crowded) == []
    assert current_snapshot(spark, crowded) == snapshot
    later = jobs.store_articles(spark.createDataFrame([("0.1", "text", "s", "May 1, 2017"), ("new", "text", "s", "May 1, 2017")], ARTICLES), crowded)
    assert later.inserted == 1 and sum(stored_rows(spark, crowded).values()) == sum(before.values()) + 1


def test_large_partitions_get_several_files(spark, crowded):
    before = stored_rows(spark, crowded)
    size = max(r.bytes for r in maintenance.data_files(spark, crowded).collect())
    maintenance.compact_articles(spark, crowded, target_bytes=size - 1)
    assert stored_rows(spark, crowded) == before


def test_compaction_that_stops_midway_loses_nothing(spark, crowded, monkeypatch):
    before = stored_rows(spark, crowded)

    def stop(*args):
        raise OSError("connection lost")

    monkeypatch.setattr("content_triage.sources.tables._commit", stop)
    with pytest.raises(OSError, match="connection lost"):
        maintenance.compact_articles(spark, crowded)
    monkeypatch.undo()
    assert stored_rows(spark, crowded) == before
    assert len(maintenance.compact_articles(spark, crowded)) == 2
    assert stored_rows(spark, crowded) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_partitions_of_both_deliveries(spark, data_dir, scale):
    rows = dataset.compact_articles(spark, str(data_dir / scale)).collect()
    assert {r.files for r in rows} == {1} and len({r.date_key for r in rows}) == len(rows)
    assert sum(r.articles for r in rows) == dataset.ingest_text_rerun(spark, str(data_dir / scale)).count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expired_items_go_everywhere(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = dataset.purge_expired(spark, folder, dt.date(2019, 7, 1)).collect()
    d = dataset.Deliveries(spark, folder)
    ranked = rule_list(rules_of_current(d.taxonomy())[1])
    limit = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)

    def time(date):
        for pattern in ("%B %d, %Y", "%b %d, %Y", "%d-%b-%y"):
            try:
                return dt.datetime.strptime((date or "").strip(" "), pattern).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
        return limit

    text = {("Text", r.row_hash, r.category) for r in jobs.label_articles(jobs.prepare_articles(d.articles()), ranked).collect() if time(r.date) >= limit}
    assert {tuple(r) for r in rows if r.source == "Text"} == text
    kept = {r.item_id: r.category for r in rows if r.source == "Images"}
    times = dataset.files.image_set(d.listing(), d.sources()).selectExpr("filename", "unix_seconds(modified) as at").collect()
    assert set(kept) == {r.filename for r in times if r.at >= limit.timestamp()}
    labels = {r.filename: r.category for r in dataset.enrich_images(spark, folder).collect()}
    assert kept == {name: labels.get(name) for name in kept}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidates_equal_a_plain_count(spark, data_dir, scale):
    folder = str(data_dir / scale)
    d = dataset.Deliveries(spark, folder)
    ranked = rule_list(rules_of_current(d.taxonomy())[1])
    bodies = {r.row_hash: r.text for r in jobs.prepare_articles(d.articles()).collect()}
    held, size = defaultdict(Counter), Counter()
    for r in dataset.enrich_text(spark, folder).collect():
        size[r.category] += 1
        held[r.category].update({word.lower() for word in re.findall(r"[^\W\d_]+", bodies[r.row_hash] or "")})
    wanted = {}
    for category in set(size) - {"Unknown"}:
        for word, a in held[category].items():
            if not any(keyword in word for _, keyword, _ in ranked):
                b, A, B = held["Unknown"][word], size[category], size["Unknown"]
                wanted[category, word] = (a, b, round(math.log((a + 0.5) * (B - b + 0.5) / ((A - a + 0.5) * (b + 0.5))), 9))
    got = {(r.category, r.word): (r.flagged_articles, r.benign_articles, round(r.score, 9)) for r in dataset.keyword_candidates(spark, folder).collect()}
    assert got == wanted


def test_suggestions_equal_a_plain_model(spark):
    # Articles made up for the test: harbour news, some of it labelled by its title, and garden news.
    pick = random.Random(5)
    harbour, garden, common = (["".join(pick.choices("abcdefghij", k=6)) for _ in range(30)] for _ in range(3))
    article = lambda own: " ".join(pick.choices(own, k=12) + pick.choices(common, k=12))
    rows = [(f"f{i}", "Smuggling again", article(harbour), "Crime") for i in range(40)]
    rows += [(f"g{i}", "Roses", article(garden), "Unknown") for i in range(200)]
    rows += [(f"h{i}", "Quay news", article(harbour), "Unknown") for i in range(5)]
    rows += [("k", "Quay news", article(harbour) + " SMUGGLING", "Unknown"), ("n", "No text", None, "Unknown"), ("e", None, "", "Unknown"), ("t", None, article(harbour).upper(), "Unknown")]
    labelled = spark.createDataFrame(rows, "row_hash string, title string, text string, category string")
    ranked = [(1, "smuggling", "Crime"), (2, "arson", "Fire")]

    held, size = defaultdict(Counter), Counter()
    for _, _, text, category in rows:
        size[category] += 1
        held[category].update(set((text or "").lower().split()))
    A, B = size["Crime"], size["Unknown"]
    share = {w: ((a + 0.5) / (A + 1), (held["Unknown"][w] + 0.5) / (B + 1)) for w, a in held["Crime"].items() if a >= 5}
    wanted = {}
    for row_hash, _, text, category in rows:
        own = set((text or "").lower().split())
        odds = math.log((A + 0.5) / (B + 0.5)) + sum(math.log(p / q) if w in own else math.log((1 - p) / (1 - q)) for w, (p, q) in share.items())
        if category == "Unknown" and odds > 0 and "smuggling" not in own:
            wanted[row_hash] = odds
    assert set(wanted) == {"h0", "h1", "h2", "h3", "h4", "t"}

    found = candidates.suggest_labels(labelled, candidates.word_counts(labelled), ranked).collect()
    assert {r.row_hash: r.log_odds for r in found} == pytest.approx(wanted)
    assert all(r.category == "Crime" and len(r.words) == 5 and set(r.words) <= set(harbour) for r in found)
    nothing = labelled.where("category = 'Unknown'")
    assert candidates.suggest_labels(nothing, candidates.word_counts(nothing), ranked).count() == 0
    assert candidates.suggest_labels(labelled.limit(0), candidates.word_counts(labelled.limit(0)), []).count() == 0
