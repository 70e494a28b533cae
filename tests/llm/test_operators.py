"""The training-data operators against brute-force versions, round trips and held-out rows.

All texts here are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import (
    bpe, jaccard_join, language_id, lattice_lm, mixing, pieces, quality_rules, sharding, stages, token_table, toxicity, vector_search,
)
from riskloom.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, row string, score string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "x", "a a a a a a", "naïve 中文 \U0001f600  b", "x" * 3000, "two  blanks \n\n and\r\nlines ",
       "it's <|endoftext|> 12,345 <|endoftext|>", "the same line\nthe same line\nthe same line"]


def frame(spark, texts, langs=("en", "de", None)):
    """Rows with clashing extra columns; the first row comes twice."""
    rows = [(i, t, langs[i % len(langs)], f"s{i % 4}" if i % 5 else None, "r", "s", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def prose(seed, n, low=20, high=80, words=400):
    r = random.Random(seed)
    return [" ".join(f"w{r.randrange(words)}" for _ in range(r.randrange(low, high))) for _ in range(n)]


def test_quality_measures_match_brute_force(spark):
    texts = ODD + prose(1, 5) + [" ".join(["one two three four five six"] * 4)]
    got = {r.row.doc_id: r for r in quality_rules.with_measures(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        seen, covered = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)), set()
        for k in range(len(w) - 4):
            if seen[tuple(w[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact_and_cutoffs_spare_good_documents(spark):
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(2), F.lit(100), 0.05)).first()[0]
    assert tail == pytest.approx(sum(np.prod([(100 - j) / (j + 1) for j in range(k)]) * 0.05**k * 0.95**(100 - k) for k in range(3)))
    good, bad = prose(2, 400), [t.replace(" ", "$$$ ") for t in prose(3, 40)]
    docs = frame(spark, good + bad, langs=("en",))
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(440)], "doc_id long, quality int")
    measured = quality_rules.with_measures(docs)
    judged = quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, labels)).collect()
    assert all(r.kept == (r.row.doc_id < 400) for r in judged if not r.base_failed)


def test_rules_are_chosen_by_what_they_add_and_certified_together(spark):
    def rows(n, good, symbols=0, lines=0, chars=40):
        return [("en", good, 10, chars, symbols, 10, lines, 0)] * n

    def cutoffs(*parts):
        labelled = spark.createDataFrame(sum(parts, []), "stratum string, good boolean, " + ", ".join(f"{m} long" for m in quality_rules.MEASURES))
        return quality_rules.choose_cutoffs(labelled).first().cutoffs

    clean = rows(1900, True)
    # Repeated lines mark only bad documents that their symbols give away too, and some good ones.
    assert set(cutoffs(clean, rows(20, True, lines=5), rows(100, False, symbols=30, lines=5))) == {"symbols_per_word"}
    # Either rule alone rejects 3 % of the good documents, both together 6 %.
    assert set(cutoffs(clean, rows(60, True, symbols=30), rows(60, True, lines=5), rows(200, False, symbols=30),
                       rows(150, False, lines=5))) == {"symbols_per_word"}
    assert set(cutoffs(clean, rows(200, False, symbols=30), rows(150, False, lines=5))) == {"symbols_per_word", "repeated_line_share"}


def test_strata_without_cutoffs_of_their_own_are_judged_by_the_base_rules(spark):
    # Made-up languages: four small ones whose bad texts have long words, and two written in long words throughout.
    long = [" ".join(f"{w:x<30}" for w in t.split()) for t in prose(13, 280)]
    rows = [(t, f"small{i % 4}", 1) for i, t in enumerate(prose(14, 240))] + [(t, f"small{i % 4}", 0) for i, t in enumerate(long[:80])]
    rows += [(t, "all good", 1) for t in long[80:260]] + [(t, "unlabelled", None) for t in long[260:]]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang, _) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q) for i, (*_, q) in enumerate(rows)], "doc_id long, quality int")
    measured = quality_rules.with_measures(docs)
    cutoffs = quality_rules.learn_cutoffs(measured, labels)
    assert {r.stratum: r.cutoffs for r in cutoffs.collect()} == {x: {} for x in ("small0", "small1", "small2", "small3", "all good")}
    assert all(r.kept != r.base_failed for r in quality_rules.judge(measured, cutoffs).collect())


def test_codec_and_token_table_match_the_library(spark):
    library, texts = Tokenizer.from_file(TOKENIZER), ODD + prose(4, 30)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    docs = frame(spark, texts)
    for r in bpe.encode_texts(docs, bpe.load(TOKENIZER), decode=True).collect():
        assert list(np.frombuffer(r.token_ids, "<u4")) == expected[r.doc_id]
        assert r.decoded == library.decode(expected[r.doc_id], skip_special_tokens=False)
    path = new_run_dir(spark, "tokens")
    token_table.write_tokens(docs.where("size is not null").dropDuplicates(["doc_id"]), path, TOKENIZER, shards=3)
    start = 0
    for r in sorted(token_table.read_tokens(spark, path).collect()):
        assert r.start == start and list(np.frombuffer(r.token_ids, "<u4")) == expected[r.key] + [2]
        start += len(expected[r.key]) + 1


def test_encoding_holds_one_batch_at_a_time():
    before = []

    def batches():
        for k in range(3):
            assert not before or before[-1]() is None
            batch = pa.RecordBatch.from_pydict({"text": [f"word{k} " * 50_000] * 5})
            before.append(weakref.ref(batch))
            yield batch
            del batch

    codec, parts = bpe.load(TOKENIZER), []
    encoder = pieces.PieceIds(bpe.PieceEncoder(codec.specials, bpe.merged(codec)))
    for part in pieces.encode_batches(batches(), "text", encoder):
        parts.append(part.num_rows)
        del part
    assert sum(parts) == 15 and max(parts) <= 3              # 300 to 350 KB each


def test_planes_round_trip_over_several_blocks():
    ids = np.arange(1000, dtype="<u4").tobytes()
    planes = token_table.to_planes(ids, block=64)
    assert len(planes) == 4 * 16 and token_table.from_planes(planes, 1000) == ids


def brute_groups(texts, percent=75):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize("group_rows, group_bytes", [(3000, 1 << 26), (7, 1 << 26), (3000, 2000)])
def test_near_duplicates_match_brute_force(spark, group_rows, group_bytes):
    r, texts = random.Random(5), ODD + prose(6, 12)
    for base in prose(7, 3, 60, 90):
        for _ in range(14):                                  # near copies around the limit
            w = base.split()
            for _ in range(r.randrange(0, 5)):
                w[r.randrange(len(w))] = f"edit{r.randrange(9999)}"
            texts.append(" ".join(w))
    got = {x.id: (x.n_shingles, x.component_id) for x in
           jaccard_join.near_duplicates(frame(spark, texts), group_rows=group_rows, group_bytes=group_bytes).collect()}
    assert got == brute_groups(texts)


def test_a_shared_passage_makes_no_group(spark, monkeypatch):
    """Unrelated documents that share a passage are told apart before any of them is joined. All texts are made up."""
    monkeypatch.setattr(jaccard_join, "pivot_regions", lambda *args: pytest.fail("unrelated documents in one large group"))
    texts = ["the same seven words in each text " + " ".join(f"w{i}x{k}" for k in range(5)) for i in range(60)]
    got = jaccard_join.near_duplicates(frame(spark, texts), group_rows=20, sample=0).collect()
    assert {r.id: r.component_id for r in got if r.n_shingles == 8} == {i: i for i in range(60)}


def test_small_tables_are_sent_to_the_texts(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, kind in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
            joined = spark.range(1000).join(jaccard_join.sent_if_small(spark.range(10), most), "id", "left_anti")
            assert kind in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.count() == 990
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_near_copies_are_compared_once():
    compared = []

    def near(i, rest):
        compared.append(len(rest))
        return rest != 7

    assert jaccard_join.clusters(3000, near).tolist() == [7 if i == 7 else 0 for i in range(3000)]
    assert sum(compared) < 2 * 3000


def test_a_mass_of_near_copies_is_joined_by_its_pivots(spark):
    r, base = random.Random(11), [f"w{k}" for k in range(200)]
    texts = []
    for k in range(400):                                     # 400 near copies, and 6 texts that share half of each
        w = list(base)
        w[r.randrange(200)] = f"edit{k}"
        texts.append(" ".join(w))
    texts += [" ".join(base[:130] + [f"own{k}-{j}" for j in range(70)]) for k in range(6)]
    found = jaccard_join.shingle_sets(jaccard_join.word_hashes(), texts)
    rows = [(0, i, i, s.tobytes(), 9) for i, s in enumerate(found)]
    sets = spark.createDataFrame(rows, "root long, id long, key long, shingles binary, parts long")
    links, cells = jaccard_join.pivot_regions(sets, 75, task_rows=50, task_bytes=1 << 26)
    assert {x.a for x in links.collect()} >= set(range(400)) - {x.b for x in links.collect()}
    copies = cells.groupBy("id").count().collect()           # no set goes to every task
    assert max(x["count"] for x in copies if x.id < 400) <= 1
    assert cells.groupBy("region", "x", "y").count().agg({"count": "max"}).first()[0] <= 150


def test_threshold_search_finds_the_exact_best(spark):
    r = np.random.default_rng(8)
    vectors = np.vstack([r.integers(-50, 50, (300, 6)), np.tile([9, 9, 9, 9, 9, 9], (20, 1)), np.zeros((2, 6), int)])
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = defaultdict(list)
    for x in vector_search.top_k(df.where("vec_id % 50 = 0"), df, query_rows=3, candidate_rows=64).orderBy("query_id", "rank").collect():
        found[x.query_id].append((x.vec_id, x.score))
    for q in range(0, len(vectors), 50):
        s = vectors @ vectors[q]
        assert found[q] == [(i, s[i]) for i in sorted(range(len(s)), key=lambda i: (-s[i], i)) if i != q][:5]


def test_hilbert_index_visits_neighbouring_cells(spark):
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * k) % 8).cast("int").alias(f"c{k}") for k in range(3)])
    rows = sorted(cells.select(sharding.hilbert_index([F.col(f"c{k}") for k in range(3)], 3).alias("h"), "*").collect())
    assert [x.h for x in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_hold_equal_counts_without_gaps(spark):
    rows = sharding.hilbert_shards(frame(spark, prose(9, 52)), ["source", "lang"], ["doc_id"], shards=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert {len(x) for x in slots.values()} <= {6, 7} and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shards_follow_the_curve_through_whole_values(spark):
    # Sources that differ only after a long common beginning, one of them with half of all rows.
    names = [f"https://example.org/archive/{c}" for c in "abcdefgh"]
    rows = [(i, names[i % 16 % 9 % 8] if i % 11 else None, float(i * 37 % 101)) for i in range(640)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size double")
    got = sorted(sharding.hilbert_shards(df, ["source", "size"], ["doc_id"], shards=4).collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.curve_index, r.row.doc_id) for r in got] == sorted((r.curve_index, r.row.doc_id) for r in got)

    def classes(values):
        known = sorted(v for v in values if v is not None)
        edges = [known[int(k / 32 * len(known))] for k in range(1, 32)]
        return [0 if v is None else sum(e <= v for e in edges) for v in values]

    by_id = {r.row.doc_id: r.curve_index for r in got}
    source = dict(zip(range(640), classes([r[1] for r in rows])))
    assert len({source[i] for i in range(640)}) == 9                # eight names and null
    cells = spark.createDataFrame([(i, c, d) for (i, c), d in zip(source.items(), classes([r[2] for r in rows]))], "i long, c int, d int")
    expected = {r.i: r.h for r in cells.select("i", sharding.hilbert_index([F.col("c"), F.col("d")]).alias("h")).collect()}
    assert sum(by_id[i] != expected[i] for i in by_id) <= 0.1 * 640     # numbers are cut at approximate quantiles


def test_blocks_go_to_the_highest_quotients_and_shards_keep_the_mix(spark):
    targets = {"a": 5300.0, "b": 2600.0, "c": 900.0, None: 130.0}
    df = spark.createDataFrame([(k, int(v), v) for k, v in targets.items()], "source string, source_size long, target double")
    got = {r.source: r.blocks for r in mixing.apportion(df, shards=4, block=10).collect()}
    for shard in range(4):
        seats = dict.fromkeys(targets, 0)
        for _ in range(int(sum(targets.values()) / 10 * (shard + 1) / 4 + 0.5)):
            seats[max(targets, key=lambda k: (targets[k] / (2 * seats[k] + 1), k is not None, k or ""))] += 1
        assert all(abs(seats[k] - got[k][shard]) <= 1 for k in targets) and sum(seats.values()) == sum(x[shard] for x in got.values())


def test_mix_takes_the_target_of_each_source(spark):
    rows = mixing.mix_sources(frame(spark, ODD + prose(10, 60)), F.coalesce(F.length("text"), F.lit(0)), block=8).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)


def test_small_sources_get_their_share(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), "id").alias("source"))
    rows = mixing.mix_sources(docs, F.lit(60)).collect()
    assert all(abs(r.taken - r.target) <= 0.2 * r.target for r in rows)


def test_languages_are_told_apart(spark):
    r, parts = random.Random(11), {"aa": "ba be bi bo", "bb": "zu zy zo zi", "cc": "kra kro kre ko"}
    texts = [(k, " ".join("".join(r.choices(p.split(), k=3)) for _ in range(12))) for _ in range(40) for k, p in parts.items()]
    df = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.fit(df.where("doc_id < 90"))
    assert all(x.lang_pred == x.row.lang for x in language_id.identify(df.where("doc_id >= 90"), model).collect())
    odd = {x.row.doc_id: x for x in language_id.identify(frame(spark, [None, "", "12 !?", "\u00bd \u00b2 \u2460 \u2167"]), model).collect()}
    assert all(x.lang_pred == "und" and x.score == 0 for x in odd.values())


def test_output_codes_keep_apart():
    for n in (2, 4, 6, 30):
        code = language_id.codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (1 if n == 2 else 4 if n > 3 else 2)


def test_toxic_words_are_found_with_their_place(spark):
    texts = prose(12, 400)
    texts = [t + " grumbleword" * (i % 4 == 0) + " end" for i, t in enumerate(texts)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).where("row.doc_id >= 300").collect()
    for r in scored:
        assert (r.score >= 0.3) == (r.row.doc_id % 4 == 0)
        assert [r.row.text[s.start:s.end] for s in r.spans] == ["grumbleword"] * (r.row.doc_id % 4 == 0)


def test_toxic_words_of_every_language_are_marked(spark):
    # Made-up texts in two languages; the second one's toxic words share only their beginning, and one text comes often.
    r = random.Random(21)
    texts = prose(22, 900, 30, 60)
    for i in range(0, 900, 6):
        texts[i] += " grumble" if i % 12 else " " + " ".join("vexo" + "".join(r.choices("abcdef", k=3)) for _ in range(3))
    texts[6:300:6] = [texts[6]] * 49
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).where("row.doc_id >= 600").collect()
    assert np.mean([(x.score >= 0.3) == (x.row.doc_id % 6 == 0) for x in scored]) > 0.98


def test_chain_marginals_match_enumeration():
    e, t = np.array([0.3, -1.0, 2.0]), np.array([0.5, -0.2, 1.1])
    weight, hot = 0.0, np.zeros(3)
    for k in range(8):
        tags = [k >> i & 1 for i in range(3)]
        steps = sum({(0, 0): 0, (0, 1): t[0], (1, 0): t[1], (1, 1): t[2]}[p] for p in zip(tags, tags[1:]))
        w = np.exp(e @ tags + steps)
        weight, hot = weight + w, hot + w * np.array(tags)
    chains = toxicity.Chains(np.array([3]))
    forward, total = chains.forward(e, t)
    assert total[0] == pytest.approx(np.log(weight))
    assert 1 / (1 + np.exp(-forward - chains.backward(e, t))) == pytest.approx(hot / weight)


def test_lattice_sums_all_segmentations_and_scores_every_row(spark):
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0}
    ways = [-2.0 - 2.5, -1.0 - 1.5 - 2.5, -1.0 - 3.0]
    assert lattice_lm.lattice_score(b"ab", scores, 2) == pytest.approx(np.log(np.exp(ways).sum()))
    vocabulary, texts = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ODD + prose(13, 30)
    docs = frame(spark, texts)
    for head in (1, 10_000):                                  # most words by the join, or by the table in memory
        model = lattice_lm.fit(docs, vocabulary, F.col("doc_id") % 2 == 0, head=head)
        counts = Counter(w for i in [0, *range(0, len(texts), 2)] for w in (texts[i] or "").encode().lower().split() + [b"\n"])
        n, kinds = sum(counts.values()), len(counts)
        for r in lattice_lm.likelihood(docs, model).collect():
            words = (r.row.text or "").encode().lower().split() + [b"\n"]
            assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in words))
            assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words)) and r.score < 0


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    measured = quality_rules.with_measures(none)
    path = new_run_dir(spark, "tokens")
    token_table.write_tokens(none, path, TOKENIZER)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, labels)), vector_search.top_k(vectors, vectors),
               sharding.hilbert_shards(none, ["source"], ["doc_id"]), mixing.mix_sources(none, F.lit(1)),
               jaccard_join.near_duplicates(none), language_id.identify(none, language_id.fit(none)),
               toxicity.score_toxicity(none, toxicity.fit(none, labels)), token_table.read_tokens(spark, path),
               lattice_lm.likelihood(none, lattice_lm.fit(none, vocabulary, F.lit(True))), bpe.encode_texts(none, bpe.load(TOKENIZER))]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_stage_returns_documents_as_they_came(spark, tmp_path):
    # Made-up documents: one good text twice, a short one, a null, and columns named like the stage's own.
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = "a plain text of more than ten words that never says the same thing again"
    rows = [(1, good, "en", 7, "x"), (1, good, "en", 7, "x"), (2, "too short", None, 7, "x"), (3, None, None, None, None), (None, good, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, kept string")
    kept = stages.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)
    assert stages.keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_stages_keep_documents_without_a_number_or_with_a_repeated_one(spark):
    a, b, *others = prose(15, 22, 40, 60)
    rows = [(7, a, "x"), (7, a, "x"), (7, b, "x"), (9, a, "x")] + [(None, t, None) for t in others]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = stages.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, b, "x"), (9, a, "x"), *rows[4:]], key=str)
    mixed = stages.mix(spark, docs.withColumn("source", F.lit("s")), "")
    assert mixed.columns == [*docs.columns, "source"]
    times, there = Counter(r.text for r in mixed.collect()), Counter(t for _, t, _ in rows)
    assert all(there[t] <= times[t] <= 2 * there[t] for t in there)


def test_documents_pass_when_no_language_is_known(spark):
    docs = frame(spark, ["plain words", "\u4e2d\u6587", "12 !?", "", None], langs=(None,))
    assert sorted(r.doc_id for r in stages.keep_identified(spark, docs, "").collect()) == [0, 0, 1]
