"""Token ids, token files, packing and pieces against the plain way to do the same."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import elias_fano
from tillwise.llm.packing import pack_documents, pack_lengths
from tillwise.llm.pieces import PieceEncoder
from tillwise.llm.queries import corpus_token_totals
from tillwise.llm.token_files import read_token_file, write_token_file
from tillwise.llm.token_ids import WordEncoder
from tillwise.llm.token_totals import commit_changes, read_totals

# Made up to hold white space, control strings and letters where cuts are hard.
ODD = [
    "a  b", "a\n b", " a", "a ", "a\t\n b", "<|endoftext|> x", "x <|endoftext|>y", "", "\n", "a \n\nb c", "a\0b c", None,
    "don't stop, it's 'll é́ ｆ", "x\n", "a\n\nb c", "a.\nB, c ,d., e.", "word, Next. End", "Σίσυφος ΑΣ. b", "x" * 5000,
]
DOCS = "doc_id long, text string, n_tokens string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_tokenizer(name):
    encoder = WordEncoder(tokenizer(name), max_words=40)
    for texts in (ODD, ODD[::-1]):
        wanted = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))] == wanted


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 3], list(range(0, 10**6, 997)), [2**40, 2**40 + 1]])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(**elias_fano.encode(np.array(values, dtype=np.int64)))
    assert coded.all().tolist() == values
    picks = list(range(0, len(values), 7))[::-1]
    assert coded.select(np.array(picks, dtype=np.int64)).tolist() == [values[i] for i in picks]


def test_token_file_round_trip(spark):
    rows = [(i * 3, t, "other") for i, t in enumerate(ODD)] + [(None, "no id", None)]
    path = os.path.join(tempfile.mkdtemp(), "file")
    write_token_file(spark.createDataFrame(rows, DOCS), path, tokenizer("word_bpe_49k.json"), segment_ids=20)
    plain, start = WordEncoder(tokenizer("word_bpe_49k.json")).tokenizer, 0
    found = read_token_file(spark, path).orderBy("doc_id").collect()
    assert len(found) == len(ODD)
    for (doc, text, _), row in zip(rows, found):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("lengths", [[1], [64] * 5, [40] * 30, [1, 63, 65, 200, 7, 7, 7], list(range(1, 150)) * 3])
def test_packing_places_every_id_once(lengths):
    pieces, sequences = pack_lengths(np.array(lengths), 64, min_piece=4)
    for doc, n in enumerate(lengths):
        own = sorted((s, m) for d, s, m, *_ in pieces.tolist() if d == doc)
        assert [s for s, _ in own] == [sum(m for _, m in own[:i]) for i in range(len(own))]
        assert sum(m for _, m in own) == n
    ends = []
    for k in range(sequences):
        inside = sorted((o, m) for *_, m, q, o in pieces.tolist() if q == k)
        assert [o for o, _ in inside] == [sum(m for _, m in inside[:i]) for i in range(len(inside))]
        ends.append(sum(m for _, m in inside))
    assert max(ends) <= 64 and sum(64 - e for e in ends) < 64 + 4 * sequences


def test_packing_of_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), tokenizer("byte_bpe_50k.json")).count() == 0


def best_total(encoder, word):
    """Largest total score of any way to cut a word, tried one by one."""
    scores = dict(zip(encoder.piece.tolist(), encoder.score.tolist()))
    model, best = encoder.processor, [0.0]
    for end in range(1, len(word) + 1):
        ways = []
        for start in range(end):
            piece = model.piece_to_id(word[start:end])
            known = piece in scores and model.id_to_piece(piece) == word[start:end]
            if known or start == end - 1:
                ways.append(best[start] + (scores[piece] if known else encoder.unknown))
        best.append(max(ways))
    return best[-1], scores


def test_pieces_have_the_best_score_and_restore_the_text():
    encoder = PieceEncoder(tokenizer("piece_bpe_32k.model"), max_words=30)
    texts = [t for t in ODD if t and "\0" not in t] + ["", "thinking, of things", "  two  spaces ", "a\ue000 b\ue000c"]
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))]
    assert encoder.decode(pa.array(ids, pa.list_(pa.int32()))) == texts
    for word in ("▁thinking", "▁things", "▁spaces", "▁of"):
        total, scores = best_total(encoder, word)
        found = np.frombuffer(encoder._new_ids(pa.array([word]))[0].as_py(), "<u4").tolist()
        assert sum(scores[i] for i in found) == pytest.approx(total)


def test_totals_count_a_repeated_batch_once(spark):
    kind = "source string, lang string, tokenizer string, change string, n_tokens int, old_tokens int"
    added = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", 1, None)], kind)
    changed = spark.createDataFrame([("a", "en", "v1", "revise", 7, 10), ("a", "en", "v1", "delete", None, 5), (None, None, "v1", "delete", None, 1)], kind)
    rollup = os.path.join(tempfile.mkdtemp(), "totals")
    for batch, rows in (("1", added), ("1", added), ("2", changed), ("2", changed), ("1", added)):
        commit_changes(rows, rollup, batch)
    assert [tuple(r) for r in read_totals(spark, rollup).collect()] == [("a", "en", "v1", 1, 7)]


def test_totals_cover_documents_labelled_toxic(spark):
    folder = tempfile.mkdtemp()
    rows = [(1, "one two", "en", "a"), (2, "three", "en", "a"), (3, "four", "de", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in corpus_token_totals(spark, folder).collect()}
    ids = WordEncoder(tokenizer("word_bpe_49k.json")).encode(pa.array([r[1] for r in rows]))
    n = [len(x) // 4 for x in ids]
    assert found == {("a", "en"): (2, n[0] + n[1]), ("b", "de"): (1, n[2])}
