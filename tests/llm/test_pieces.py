import random

from sentencepiece import SentencePieceProcessor

from panelcast.llm.common import tokenizer_file
from panelcast.llm.pieces import PieceTable, encode_pieces


def test_equals_the_library_on_random_strings():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        table = PieceTable(f.read())
    pick = random.Random(3)
    for _ in range(2000):
        text = "".join(pick.choice("abe thin▁ ngorél\n日") for _ in range(pick.randint(0, 50)))
        assert table.encode(text) == table.processor.encode(text), repr(text)


def test_documents(spark, docs, no_docs, corpus):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for row in encode_pieces(docs, model, decode=True).collect():
        ids = library.encode(corpus[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert encode_pieces(no_docs, model).count() == 0
