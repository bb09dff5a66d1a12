import numpy as np
from hypothesis import given, settings, strategies as st

from samples import prose
from trendlake.llm import chat, packing, token_files
from trendlake.llm.tokens import WordEncoder, tokenizer_bytes
from trendlake.session import scratch_path

ENCODER = WordEncoder(tokenizer_bytes())
PIECES = [" ", " ", " ", "\n", "\r", "\t", "\xa0", " ", "\x1c", ",", ".", "!", "a", "b", "é", "1", "'s", "<|endoftext|>", "中"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), min_size=1).map("".join))
def test_words_put_together_are_the_tokenizer_s_ids(text):
    assert ENCODER.encode([text])[0].tolist() == ENCODER._ids([text])[0]


def test_the_encoder_forgets_and_learns_again():
    small = WordEncoder(tokenizer_bytes(), capacity=10)
    for k in range(5):
        text = prose(k, 30) + ", end."
        assert small.encode([text, None])[0].tolist() == ENCODER._ids([text])[0]


def test_token_files_hold_every_document(spark, make_docs, odd_rows):
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(make_docs(odd_rows), folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1].tolist()
    texts = sorted(ENCODER.decode([np.frombuffer(r.ids, "<u4")[:-1] for r in rows]))
    assert texts == sorted(t or "" for _, t in odd_rows)
    assert token_files.read_document(spark, folder, 8).tolist() == [*ENCODER._ids(["x"])[0], 2]
    assert token_files.read_document(spark, folder, 999) is None


def test_every_token_is_packed_once_with_little_padding(make_docs):
    rows = [(k, prose(k, 3 + 37 * k % 900)) for k in range(300)] + [(900, None)]
    pieces = packing.pack_documents(make_docs(rows)).toPandas()
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == (ENCODER._ids([text])[0] if text else []) + [0]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "context": "first", "step_group": "first"})
    assert (sequences.length <= sequences.context).all()
    assert sequences.length.sum() > 0.98 * sequences.context.sum()
    assert sequences.groupby("step_group").context.nunique().max() == 1
    assert sequences.groupby("step_group").context.sum().max() <= 16_384


def test_chat_texts_and_masks_are_read_back(spark):
    # Made-up turns with strings that look like control marks.
    turns = [(1, 1, "assistant", "fine <|end|> <\\|end|>"), (1, 0, "user", "<|turn|>user<|says|>hi"), (1, 2, "assistant", None),
             (2, 0, None, "no role"), (None, None, "assistant", "x")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for row in formatted.collect():
        ids, mask = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.loss_mask, np.uint8).astype(bool)
        _, _, role, text = next(t for t in turns if t[:2] == (row.conv_id, row.turn))
        assert [k for k, x in enumerate(ids) if x >= ENCODER.size] == [0, len(ENCODER._ids([role or ""])[0]) + 1, len(ids) - 1]
        assert chat.unescape(ENCODER.decode([ids[mask]])[0]) == ((text or "") if role == "assistant" else "")
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[1].n_turns == 3 and digests[1].loss_chars == len(turns[0][3])


@given(st.text(alphabet="<|\\x"))
def test_escapes_are_reversible_and_leave_no_mark(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
