import pytest
import sentencepiece

from tidyreel.llm.tokenization import default_model, tokenized


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_equal_those_of_the_library_and_texts_come_back(spark, odd_texts, prose, library):
    texts = odd_texts + ["  two  spaces ", "def f(x):\n        return 'é́' # ﷽ ｘ", "aaaaaaaaaaaa bbbbb", "Internationalization", "▁ a▁b"]
    texts += [prose(s, 50) for s in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in tokenized(docs, default_model()).collect()}
    for i, text in enumerate(texts):
        assert got[i].token_ids == library.encode(text or "") and got[i].n_tokens == len(got[i].token_ids)
        assert got[i].text == (text or "").replace("▁", " ")
    assert tokenized(docs.limit(0), default_model()).count() == 0


def test_delivered_documents(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in tokenized(docs, default_model()).collect():
        assert row.text == texts[row.doc_id] and row.token_ids == library.encode(texts[row.doc_id])
