"""Every operator copes with odd rows, clashing columns and empty tables."""

import pytest

from trendlake.llm import (chat, decontamination, exact_dedup, language, language_model, packing, sharding, simhash,
                           token_files, toxicity)
from trendlake.session import scratch_path


def _token_files(spark, docs):
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, folder)
    return token_files.read_token_files(spark, folder)


def _language(spark, docs):
    prototypes = language.learn_prototypes(docs.selectExpr("*", "if(text is null, null, 'xx') as lang"))
    return docs.select("doc_id", language.predicted_language(prototypes))


def _toxicity(spark, docs):
    labels = docs.selectExpr("doc_id", "case when doc_id % 3 = 0 then 1 when doc_id = 8 then null else 0 end as toxic")
    return toxicity.fit_toxicity(docs, labels).scored(docs)


def _language_model(spark, docs):
    return language_model.score_documents(docs.selectExpr("*", "doc_id % 2 = 0 as learned"))


BY_ROW = {
    "token_files": _token_files, "language": _language, "toxicity": _toxicity, "language_model": _language_model,
    "duplicate_groups": lambda spark, docs: exact_dedup.duplicate_groups(docs),
    "near_duplicate_groups": lambda spark, docs: simhash.near_duplicate_groups(docs),
    "shard_documents": lambda spark, docs: sharding.shard_documents(docs),
    "format_turns": lambda spark, docs: chat.format_turns(docs.selectExpr("doc_id conv_id", "1 turn", "'user' role", "text")),
}


@pytest.mark.parametrize("name", BY_ROW)
def test_a_row_per_document_whatever_it_holds(spark, make_docs, odd_rows, name):
    assert BY_ROW[name](spark, make_docs(odd_rows)).count() == len(odd_rows)
    assert BY_ROW[name](spark, make_docs([])).count() == 0


def test_packing_and_decontamination_take_odd_and_empty_tables(spark, make_docs, odd_rows):
    assert packing.pack_documents(make_docs([])).count() == 0
    assert packing.pack_documents(make_docs(odd_rows)).select("doc_id").distinct().count() == len({i for i, _ in odd_rows})
    items = make_docs(odd_rows).selectExpr("doc_id item_id", "text")
    docs = make_docs(odd_rows)
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    pairs = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert {(1, 2), (2, 1), (6, 6), (20, 20)} <= pairs and not any(3 in p or 5 in p for p in pairs)
