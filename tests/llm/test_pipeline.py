"""The corpus pipeline from documents to packed sequences, over made-up tables."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from cardflow.llm import packing

# Made up for the test; it opens nothing.
KEY = "q7Rk2ZpX9vLw4TnB8sYd3HfJ6mGc1VaE"


def made_up_tables():
    pick = random.Random(11)
    words = ["".join(pick.choice("abcdefghiklmnoprstuvw") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n)) + "."
    junk = lambda n: " ".join(pick.choice(words) + pick.choice(["***", "###", "&&&"]) for _ in range(n))
    texts = [prose(5 + i % 150) for i in range(300)] + [junk(5 + i % 150) for i in range(200)]
    item = prose(30)
    texts += [texts[140], prose(60) + " " + item + " " + prose(60), f'{prose(80)} api_key = "{KEY}" {prose(20)}',
              None, "", " \n"]
    return texts, [(i, 1 if i < 300 else 0, 0) for i in range(0, 500, 2)], [(1, item), (2, None)]


def write_tables(spark, folder, texts, labels, items):
    for name, rows, schema in [
            ("documents", [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", items, "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_clean_documents_stay_and_all_others_go(spark, tmp_path):
    texts, labels, items = made_up_tables()
    write_tables(spark, str(tmp_path), texts, labels, items)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # Short documents stay too; junk, the copy, the benchmark passage and texts without words go.
    assert set(pieces.doc_id) == {*range(300), 502}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    sizes = pieces.drop_duplicates("doc_id").set_index("doc_id").doc_tokens
    whole = {i: len(tokenizer.encode(texts[i], add_special_tokens=False).ids) + 1 for i in sizes.index}
    assert all(sizes[i] == whole[i] for i in range(300)) and sizes[502] < whole[502]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
