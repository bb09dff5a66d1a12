"""Models are tested by what they get right on rows they have not seen."""

import math
from collections import Counter

from pyspark.sql import functions as F

from samples import prose
from trendlake.llm import decontamination, language, language_model, sharding, toxicity

LANGUAGES = {"aa": "ba ce di fo gu ha", "bb": "zork plim wug tej snü", "cc": "ше ти ло ка бу"}


def test_languages_of_unseen_texts(make_docs):
    rows = [(k, prose(k, 5 + k % 30, LANGUAGES[["aa", "bb", "cc"][k % 3]])) for k in range(240)]
    docs = make_docs(rows).withColumn("lang", F.element_at(F.array(*map(F.lit, LANGUAGES)), (F.col("doc_id") % 3 + 1).cast("int")))
    prototypes = language.learn_prototypes(docs.filter("doc_id < 150"))
    found = docs.withColumn("found", language.predicted_language(prototypes)).filter("doc_id >= 150").collect()
    assert sum(r.found.lang == r.lang for r in found) >= 0.95 * len(found)
    assert all(0 < r.found.score <= 1 for r in found)
    none = make_docs([(1, "12 ?"), (2, None)]).select(language.predicted_language(prototypes).alias("f")).collect()
    assert {(r.f.lang, r.f.score) for r in none} == {("und", 0.0)}


def test_toxic_words_and_stems_are_learned_from_labels(spark, make_docs):
    # "grobnak" and words that begin with "vilm" stand for insults.
    def text(k):
        words = prose(k, 60).split()
        if k % 4 == 0:
            words[5::15] = ["grobnak", "vilm" + words[0], "grobnak", "vilm" + words[1]]
        return " ".join(words)

    docs = make_docs([(k, text(k)) for k in range(1200)])
    labels = spark.range(900).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    scores = toxicity.fit_toxicity(docs, labels).scored(docs).filter("row.doc_id >= 900").collect()
    right = sum((r.score >= 0.5) == (r.row.doc_id % 4 == 0) for r in scores)
    assert right >= 0.97 * len(scores) and all(0 <= r.score <= 1 for r in scores)


def test_obfuscated_hits_and_second_persons_count():
    lexicon = {"grobnak": 3.0}
    values = dict(zip(toxicity.FEATURES, toxicity.features("You grobnak! and gr0bnak", lexicon, frozenset(["grob"]))))
    assert values["hits near a second person"] > 0 and values["obfuscated hits"] > 0 and values["hits"] > 0


def test_words_in_capitals_count_in_any_text():
    for text, share in (("quiet words and one GROBNAK", 1 / 5), ("ALL BUT one", 2 / 3), ("none at all", 0)):
        assert dict(zip(toxicity.FEATURES, toxicity.features(text, {}, frozenset())))["words in capitals"] == share


def test_insults_near_second_persons_count_once_each():
    """Made-up words; every place is compared with every other here."""
    words = ["you" if k % 37 == 0 else "grobnak" if k % 5 == 0 else "word" for k in range(400)]
    hits, seconds = ([k for k, w in enumerate(words) if w == wanted] for wanted in ("grobnak", "you"))
    near = sum(min(abs(k - at) for at in seconds) <= toxicity.NEAR for k in hits)
    lexicon = {"grobnak": 1.0}
    found = toxicity.features(" ".join(words), lexicon, frozenset(w[:4] for w in lexicon))
    assert math.log1p(near) in found and near < len(hits)


def test_language_model_against_counting(make_docs):
    rows = [(k, prose(k % 35, 40)) for k in range(100)] + [(200, None)]
    got = language_model.score_documents(make_docs(rows).withColumn("learned", F.col("doc_id") < 80), block_chars=3000).collect()
    words = {i: (t or "").split() + [""] for i, t in rows}
    counts = Counter(w for i, own in words.items() if i < 80 for w in own)
    total = sum(counts.values())
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    unseen = [r for r in got if 80 <= r.doc_id < 200]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def plain_model(rows, learned):
    """Log10 probabilities of all documents by the same model in dictionaries."""
    split = {k: [""] + (text or "").lower().split() + [""] for k, text in rows}
    words, pairs = Counter(), Counter()
    for k in learned:
        words.update(split[k][1:])
        pairs.update(zip(split[k], split[k][1:]))
    total, floor = words.total(), 1 / (len(words) + 1)

    def shares(k, own_words, own_pairs):
        for before, word in zip(split[k], split[k][1:]):
            context = words[before] - own_words[before]
            yield (context.bit_length(), (pairs[before, word] - own_pairs[before, word]) / max(context, 1),
                   (words[word] - own_words[word]) / max(total - own_words.total(), 1))

    def step(share):
        return 2 ** (round(8 * math.log2(share)) / 8) if share else 0

    seen = Counter((bucket, step(pair), step(word)) for k in learned
                   for bucket, pair, word in shares(k, Counter(split[k][1:]), Counter(zip(split[k], split[k][1:]))))
    weights = {bucket: [1 / 3] * 3 for bucket in range(65)}
    for _ in range(50):
        sums = {bucket: [0.0] * 3 for bucket in weights}
        for (bucket, *own), times in seen.items():
            parts = [w * c for w, c in zip(weights[bucket], [*own, floor])]
            sums[bucket] = [s + times * p / sum(parts) for s, p in zip(sums[bucket], parts)]
        mean = [sum(column) for column in zip(*sums.values())]
        for bucket, own in sums.items():
            own = [s + 5 * m / sum(mean) for s, m in zip(own, mean)]
            own[0] *= bucket > 0
            weights[bucket] = [s / sum(own) for s in own]
    return {k: sum(math.log10(sum(w * c for w, c in zip(weights[bucket], (pair, word, floor))))
                   for bucket, pair, word in shares(k, Counter(), Counter())) for k in split}


def test_scores_are_those_of_a_plain_model(make_docs):
    rows = [(k, prose(k % 70, 5 + k % 60)) for k in range(120)] + [
        (200, None), (201, "\x00 \tÉ\x0b" + "long" * 30_000), (202, " New WORDS new words "), (203, "é" * 5), (204, "")]
    learned = [k for k, _ in rows if k % 4]
    docs = make_docs(rows).withColumn("learned", F.col("doc_id") % 4 != 0)
    found = {r.doc_id: r.score for r in language_model.score_documents(docs, block_chars=2000).collect()}
    expected = plain_model([(k, text and "".join(c.lower() if c < "\x7f" else c for c in text).replace("\x00", "0")) for k, text in rows], learned)
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-6) for k in expected)


def test_scores_do_not_depend_on_the_number_of_blocks(make_docs):
    docs = make_docs([(k, prose(k % 35, 40)) for k in range(100)]).withColumn("learned", F.col("doc_id") < 80)
    one, many = ({r.doc_id: r.score for r in language_model.score_documents(docs, block_chars=n).collect()} for n in (10 ** 6, 1000))
    assert all(math.isclose(one[k], many[k], rel_tol=1e-6) for k in one)


def test_shards_are_even_and_keep_groups(make_docs):
    rows = [(k, f"group {k % 50}" if k < 300 else "hot" if k < 700 else prose(k, 5)) for k in range(1203)]
    placed = sharding.shard_documents(make_docs(rows), 8).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["count"]).all()
    assert not placed.duplicated(["shard", "slot"]).any()
    texts = dict(rows)
    parts = placed.assign(text=placed.doc_id.map(texts)).groupby("text").shard.nunique()
    assert parts["hot"] <= 5  # 400 rows need three shards of 150
    assert (parts[[f"group {k}" for k in range(50)]] == 1).mean() > 0.9


def test_leaks_are_found_word_by_word_and_rephrased(spark, make_docs):
    items = [(k, prose(1000 + k, 30)) for k in range(40)]
    rephrased = items[3][1].split()
    rephrased[4::9] = ["other"] * len(rephrased[4::9])
    rows = [(k, prose(k, 300)) for k in range(50)] + [
        (100, f"{prose(60, 90)} {items[7][1].upper()}! {prose(61, 200)}"), (101, items[9][1]),
        (102, f"{prose(62, 90)} {' '.join(rephrased)} {prose(63, 20)}"), (103, " ".join(items[5][1].split()[:8]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (5000, 15):
        leaks = decontamination.find_leaks(make_docs(rows), benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in leaks} == {(100, 7), (101, 9), (102, 3)}


def test_copies_of_any_length_are_found(make_docs):
    """Texts cut from documents, of every length from five words on, and half of
    the longest with every fourth word changed."""
    texts = [prose(k, 200) for k in range(110)]
    items = []
    for k, text in enumerate(texts[:100]):
        words = text.split()[k:k + [5, 6, 8, 11, 12, 13, 20, 30, 30, 60][k % 10]]
        if k % 10 == 8:
            words[3::4] = prose(9000 + k, len(words[3::4])).split()
        items.append((k, " ".join(words)))
    docs = make_docs([*enumerate(texts), (200, "the same few words"), (201, " ".join(items[3][1].split()[:10]))])
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, make_docs([*items, (300, "the same few words")]).withColumnRenamed("doc_id", "item_id")).collect()}
    assert leaks == {(k, k) for k in range(100)}


def test_no_copy_is_lost_in_a_benchmark_of_thousands(spark, make_docs):
    items = [(k, prose(5000 + k, 30)) for k in range(3000)]
    rows = [(k, f"{prose(k, 50)} {items[50 * k][1]} {prose(100 + k, 50)}") for k in range(60)]
    leaks = decontamination.find_leaks(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(k, 50 * k) for k in range(60)}
