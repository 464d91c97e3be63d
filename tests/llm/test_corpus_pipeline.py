"""The stages of the corpus pipeline over a small table made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import STAGES
from lodgeflow.llm.tables import stored


def test_rows_that_share_an_id_or_have_none_are_kept_once(spark):
    rng = random.Random(1)
    parts = {"aa": ["bano", "lumi", "tero", "sani"], "bb": ["schk", "wurz", "grum", "pfel"]}
    texts = [
        (lang, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(60))) for lang in ("aa", "bb") * 20
    ]
    rows = [(None if i < 10 else 7 if i < 14 else i, text, lang, "s", len(text)) for i, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:20] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), f"test_{name}")
    assert Counter(r.text for r in docs.collect()) == Counter(text for _, text in texts)
