"""Passages planted around the length from which repeated strings are removed."""

import random
from collections import Counter

from cardflow.llm import substrings

LENGTHS = [300, 330, 390, 399, 400, 401, 450, 800]


def made_up_documents(n=2500):
    """Random words, with one passage of each length in every 50th document and copies within a few."""
    pick = random.Random(9)

    def words(size):
        return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9)))
                        for _ in range(size))

    passages = {size: words(200)[:size] for size in LENGTHS}
    docs, planted = [], {}
    for i in range(n):
        text = words(120)
        if i % 50 < len(LENGTHS):
            size = LENGTHS[i % 50]
            # Digits of the document's own on both sides keep matches from running on.
            text = f"{text}{i % 10}{i}|{passages[size]}|{i}{words(90)}"
            planted[i] = size
        docs.append((i, text))
    return docs, passages, planted


def test_passages_of_400_bytes_and_more_are_removed_and_no_others(spark):
    docs, passages, planted = made_up_documents()
    count = Counter(t[i:i + 400] for _, t in docs for i in range(len(t) - 399))
    got = {r["doc_id"]: r for r in substrings.cut_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        gone = set()
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert bytes(got[doc_id]["kept"]).decode() == "".join(c for i, c in enumerate(text) if i not in gone)
        size = planted.get(doc_id, 0)
        # The mark on either side is the same in all documents, so it belongs to the passage.
        assert bool(gone) == (size + 2 >= 400)
        assert (passages[size] in bytes(got[doc_id]["kept"]).decode()) == (size + 2 < 400) if size else not gone
