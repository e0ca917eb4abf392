"""Each operator against a brute-force version, on small rows with odd cases."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from content_triage.llm import bloom_lm, decontaminate, lattice_dedup, line_dedup, line_quality, ngram_join, packing, repeats, token_files, tokens, toxicity
from content_triage.workspace import checkpoint_root
from tests.llm.conftest import invented


def words(text):
    return (text or "").encode().split()


def groups(nodes, links):
    found = {x: {x} for x in nodes}
    for a, b in links:
        both = found[a] | found[b]
        for x in both:
            found[x] = both
    return {x: min(found[x]) for x in nodes}


def test_tokens_survive_the_files(spark, odd_documents, tokenizer_json, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    wanted = Counter()
    for row in odd_documents.collect():
        ids = whole.encode(row.text or "", add_special_tokens=False).ids + [1]
        wanted[row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    for encoding in ("dictionary", "delta"):
        path = str(tmp_path / encoding)
        token_files.write_token_files(odd_documents, path, tokenizer_json, metadata=("component",), encoding=encoding)
        rows = token_files.checksums(token_files.read_token_files(spark, path)).collect()
        assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == wanted
        rows.sort(key=lambda r: r.start)
        assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
        assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)


def test_words_without_ids_when_memory_is_full(tokenizer_json, monkeypatch):
    texts = [f"one{space}two {space} three, one".encode() for space in "\u00a0\u2003\u3000"]
    wanted = [tokens.WordEncoder(tokenizer_json)(text) for text in texts]
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    full = tokens.WordEncoder(tokenizer_json)
    full(b"one two")
    assert [full(text) for text in texts] == wanted


def test_packed_sequences_have_no_gaps(odd_documents, no_documents, tokenizer_json):
    rows = packing.pack_documents(odd_documents, tokenizer_json, capacity=512, with_ids=True).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        assert r.length == len(r.tokens) <= 512 and r.start == 512 * r.piece
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert len(by_sequence) <= math.ceil(sum(r.length for r in rows) / 512) + 1
    assert packing.pack_documents(no_documents, tokenizer_json).count() == 0


def fewest(sizes, capacity):
    """Exhaustive search."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= sizes[i]:
                place(i + 1, rooms[:j] + [rooms[j] - sizes[i]] + rooms[j + 1 :])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    pick = random.Random(5)
    for _ in range(150):
        sizes = sorted((pick.randint(1, 20) for _ in range(pick.randint(1, 8))), reverse=True)
        counts, lengths = Counter(sizes), sorted(set(sizes))
        chosen = packing.dominant_set(lengths[-1], lengths, dict(counts), 20)
        if chosen:
            left = counts - Counter(chosen)
            assert sum(chosen) <= 20 and 1 + fewest(sorted(left.elements(), reverse=True), 20) == fewest(sizes, 20)
        plan = packing.plan_sequences(dict(counts), 20)
        placed = Counter()
        for in_one, times in plan:
            assert sum(size * n for size, n in in_one.items()) <= 20
            placed.update({size: n * times for size, n in in_one.items()})
        assert placed == counts


def test_repeated_passages(odd_documents, no_documents):
    rows = odd_documents.collect()
    first = {}
    for row in rows:
        own = words(row.text)
        for p in range(len(own) - 49):
            key = tuple(own[p : p + 50])
            first[key] = min(first.get(key, row.doc_id), row.doc_id)
    wanted = Counter()
    for row in rows:
        own, gone = words(row.text), set()
        for p in range(len(own) - 49):
            if first[tuple(own[p : p + 50])] < row.doc_id:
                gone.update(range(p, p + 50))
        wanted[row.doc_id, b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)] += 1
    assert Counter(map(tuple, repeats.remove_repeats(odd_documents).collect())) == wanted
    assert repeats.remove_repeats(no_documents).count() == 0


def test_every_shift_is_covered():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_near_duplicate_documents(odd_documents, no_documents):
    sets = {}
    for row in odd_documents.where("doc_id is not null").collect():
        own = words((row.text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets[row.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = groups(sets, links)
    found = ngram_join.near_duplicates(odd_documents).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(x), wanted[d]) for d, x in sets.items()}
    assert ngram_join.near_duplicates(no_documents).count() == 0


def test_rows_of_one_id_are_dropped_by_their_own_text(spark):
    a, b = " ".join(invented(1, 200)), " ".join(invented(2, 200))
    rows = [(1, a), (5, f"{a} more"), (5, b), (7, f"{b} more"), (8, None), (None, a)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (5, b), (8, None), (None, a)])


def test_contaminated_words(spark, odd_documents, no_documents):
    base = invented(1, 200)
    items = [("a", " ".join(base[50:65]).upper()), ("b", "two, words!"), ("c", None), ("d", ""), (None, "more"), ("a", " ".join(base[50:65]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in decontaminate.find_leaks(odd_documents, benchmark).collect()}
    assert found[1] == (200, [(50, 65)], ["a"]) and found[8] == (2, [(0, 2)], ["b"]) and found[9] == found[8]
    assert found[4][1:] == ([(130, 145)], ["a"]) and found[5] == found[6] == (0, [], [])
    assert decontaminate.find_leaks(no_documents, benchmark).count() == 0
    assert not any(r.spans for r in decontaminate.find_leaks(odd_documents, benchmark.limit(0)).collect())


def test_similar_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + pick.normal(scale=0.15, size=16)).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, [math.nan] * 16, 0), (64, [None] * 16, 0), (65, rows[0][1], None), (66, [], 1)]
    found = {r.vec_id: r for r in lattice_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {i: (np.array(v, np.float32).astype(float), label) for i, v, label in rows[:61]}
    cosine = lambda a, b: a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)
    links = [(a, b) for a, b in itertools.combinations(good, 2) if good[a][1] == good[b][1] and cosine(good[a][0], good[b][0]) >= 0.93]
    assert len(found) == 67 and sum(r.n_links for r in found.values()) >= 0.9 * 2 * len(links) > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(61, 67))


def test_vectors_link_across_central_ones(spark):
    # Unit vectors on an arc, each linked with its neighbours alone.
    rows = [(i, [math.cos(0.3 * i), math.sin(0.3 * i), *[0.0] * 14], 0) for i in range(10)]
    found = lattice_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 1 + (0 < i < 9), 0) for i in range(10)}


def test_repeated_lines(spark, no_documents):
    a, b = " ".join(invented(7, 30)), " ".join(invented(8, 30))
    rows = [(1, f"{a}\n\n{b}"), (2, f"{a}x\nnew"), (3, f"{b}\n{a}"), (4, None), (5, ""), (6, "new"), (None, "left")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines_removed) for r in found.collect()} == {1: (f"{a}\n\n{b}", 0), 2: ("new", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0), 6: ("", 1), None: ("left", 0)}
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_columns_may_bear_any_name(spark):
    text = " ".join(invented(9, 40))
    rows = [(1, text, 1, 1, 1), (2, text, 2, 2, 2), (3, "other words", 3, 3, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _id int, _version int, _places int")
    benchmark = spark.createDataFrame([("a", text)], "item_id string, text string")
    assert sorted(r._id for r in ngram_join.keep_one_of_each(documents).collect()) == [1, 3]
    assert [r._id for r in decontaminate.drop_contaminated(documents, benchmark).collect()] == [3]
    assert {r._places: r.lines_removed for r in line_dedup.drop_repeated_lines(documents).collect()} == {1: 0, 2: 1, 3: 0}


def test_lines_that_share_one_band_are_compared(spark):
    # Two similar lines and a more frequent one, which holds the first and as much again.
    lines = []
    for n in range(400):
        own = " ".join(invented(1000 + n, 60))
        lines.append((own[:150], own[:75] + "#" + own[76:150], own[:310]))
    rows = [(n, "\n".join(x[side] for x in lines)) for n, side in enumerate((0, 1, 2, 2, 2))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marked = {r.line: r for r in line_dedup.signatures(line_dedup.lines_of(documents), 8).join(line_dedup.lines_of(documents).select("item", "line").distinct(), "item").collect()}
    meet = lambda x, y: any(all(marked[x][f"m{h}"] == marked[y][f"m{h}"] for h in band) for band in line_dedup.BANDS)
    wanted = {y for x, y, _ in lines if meet(x, y)}
    left = line_dedup.drop_repeated_lines(documents).where("doc_id = 1").first().text.split("\n")
    assert len(wanted) > 380 and not wanted.intersection(left)


def test_sketches_rule_out_only_lines_that_differ(spark):
    own = [" ".join(invented(3000 + n, 50)) for n in range(30)]
    changed = lambda line, n: "".join("#" if at % 40 == 0 and at < 40 * n else c for at, c in enumerate(line))
    rows = [(10 * at + n, changed(line, n)) for at, line in enumerate(own) for n in range(8)]
    sketches = line_dedup.sketches(spark.createDataFrame(rows, "item long, line string"), 8)
    x, y = (sketches.select(*[F.col(c).alias(f"{side}_{c}") for c in sketches.columns]) for side in "xy")
    found = {(r.x_item, r.y_item) for r in x.join(y, F.expr(f"x_item < y_item and {line_dedup.may_link(80)}")).collect()}
    sets = {item: {line[at : at + 8] for at in range(len(line) - 7)} for item, line in rows}
    alike = {(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike and alike <= found and all(a // 10 == b // 10 for a, b in found)


def test_language_model(odd_documents, no_documents):
    texts = [(r.doc_id, [*words((r.text or "").translate({i: i + 32 for i in range(65, 91)})), None]) for r in odd_documents.collect()]
    counts = Counter(w for _, own in texts for w in own)
    total = sum(counts.values())
    base = lambda own: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
    found = bloom_lm.score_texts(odd_documents, odd_documents).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found) == sorted((d or 0, len(own), len(own)) for d, own in texts)
    assert sorted(r.base_score for r in found) == pytest.approx(sorted(base(own) for _, own in texts))
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert bloom_lm.score_texts(no_documents, no_documents).count() == 0


def test_language_model_counts_rare_words(odd_documents, monkeypatch):
    scores = lambda: sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.base_score, r.score) for r in bloom_lm.score_texts(odd_documents, odd_documents.where("doc_id != 4")).collect())
    wanted = scores()
    for most in (0, 5):
        monkeypatch.setattr(bloom_lm, "FREQUENT", most)
        assert np.array(scores()) == pytest.approx(np.array(wanted))


def test_counts_leave_the_disk_before_texts_are_scored(spark):
    texts = spark.createDataFrame([(1, "one two one two"), (2, "one three")], "doc_id long, text string")
    folders = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("counts-*"))
    before = folders()
    assert bloom_lm.score_texts(texts, texts).count() == 2
    assert folders() == before


def test_parts_of_the_filter_share_two_copies_of_the_texts(spark, monkeypatch):
    texts = spark.createDataFrame([(n, " ".join(invented(n, 50))) for n in range(40)], "doc_id long, text string")
    scores = lambda: sorted((r.doc_id, r.n_tokens, r.base_score, r.score) for r in bloom_lm.score_texts(texts, texts).collect())
    copies = lambda: {x.parent for x in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet") if "levels" in str(x.parent)}
    wanted, before = scores(), copies()
    monkeypatch.setattr(bloom_lm, "PART_BYTES", 2000)
    assert np.array(scores()) == pytest.approx(np.array(wanted), rel=1e-3)
    assert len(copies() - before) == 2


def test_filter_never_understates_a_level():
    two_buckets = 2 << (64 - bloom_lm.BUCKET_BITS)
    h = np.random.default_rng(1).integers(0, two_buckets, 5000, dtype=np.uint64)
    level = np.arange(5000) % 5 + 1
    found = bloom_lm.LogFilter(np.zeros((2, 15000 * bloom_lm.BITS // 64 // 2), np.uint64))
    found.enter(h, level)
    assert (found.ask(h) >= level).all() and (found.ask(h) > level).mean() < 0.001
    assert (found.ask(np.random.default_rng(2).integers(0, two_buckets, 1 << 20, dtype=np.uint64)) > 0).mean() < 3e-5


def test_language_model_scores_are_probabilities(spark):
    pick = random.Random(3)
    vocabulary = invented(4, 4000)
    training = [" ".join(pick.choices(vocabulary, weights=range(4000, 0, -1), k=60)) for _ in range(400)]
    counts, follows = Counter(), Counter()
    for text in training:
        own = [None, *text.split(), None]
        counts.update(own[1:])
        follows.update(itertools.pairwise(own))
    texts = spark.createDataFrame([(0, text) for text in training], "doc_id long, text string")

    total = sum(counts.values()) + 0.5 * (len(counts) + 1)

    def probability(before, word):
        """By the same rule, without wrong hits."""
        level = follows[before, word].bit_length()
        weight = 0.6 if counts[before] else 0
        return (1 - weight) * (counts[word] + 0.5) / total + weight * (2 ** (level - 1) if level else 0) / max(1, counts[before])

    contexts = [*pick.sample(sorted(w for w in counts if w), 5), "neverseen"]
    assert all(0.3 < sum(probability(c, w) for w in [*counts, "neverseen"]) < 1.0001 for c in contexts)
    asked = [(c, w) for c in contexts for w in [*(w for w in counts if w), "neverseen"]]
    rows = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(asked)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in bloom_lm.score_texts(rows, texts).collect()}
    off = [abs(found[i] - sum(math.log10(probability(*pair)) for pair in itertools.pairwise([None, *own, None]))) for i, own in enumerate(asked)]
    assert np.mean(np.array(off) > 0.05) < 0.001


def test_toxicity_of_held_out_texts(spark, data_dir, no_documents):
    folder = f"{data_dir}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.learn(documents, labels)
    truth = {r.doc_id: r.toxic for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    found = [(truth[r.doc_id], r.score >= 0.5) for r in toxicity.score_toxicity(documents, model).collect() if r.doc_id in truth]
    assert np.mean([a == b for a, b in found]) > 0.97
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_toxicity_trains_on_telling_features_alone(spark, monkeypatch):
    # Made up for the test: every fifth text holds a word that stands for a toxic one.
    texts = [(n, " ".join([*invented(n, 30), *(["badword"] if n % 5 == 0 else [])])) for n in range(200)]
    given, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda *x: given.append(x) or train(*x))
    model = toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in texts], "doc_id long, toxic int"))
    known, toxic, unlabelled, _ = given[0]
    assert sorted(known) == sorted(toxicity.features(b"badword"))
    assert all(len(x) == 2 for x in toxic) and {len(x) for x in unlabelled} == {0, 2}
    assert model.score(b"a badword") > 0.5 > model.score(b"a word")


def test_quality_of_held_out_texts(spark, data_dir, no_documents):
    folder = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = line_quality.learn(documents, labels)
    truth = {r.doc_id: r.quality for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1}
    found = [(truth[r.doc_id], r.score >= 0.5) for r in line_quality.score_quality(documents, model).collect() if r.doc_id in truth]
    assert np.mean([a == b for a, b in found]) > 0.97
    assert line_quality.score_quality(no_documents, model).count() == 0 and 0 <= model.score(b"") <= 1


def test_line_marginals_match_enumeration():
    odds, stay = np.array([0.5, -1.0, 2.0, 0.1]), 0.7
    weight = lambda y: math.exp(sum(o for o, on in zip(odds, y) if on) + stay * sum(a == b for a, b in itertools.pairwise(y)))
    every = {y: weight(y) for y in itertools.product((0, 1), repeat=4)}
    total = sum(every.values())
    good, same = line_quality.marginals(odds, stay)
    assert good == pytest.approx([sum(w for y, w in every.items() if y[i]) / total for i in range(4)])
    assert same == pytest.approx([sum(w for y, w in every.items() if y[i] == y[i + 1]) / total for i in range(3)])
