"""Small made-up tables of documents for the corpus tests; all texts are invented."""

SCHEMA = "doc_id long, text string, label string, words string, score double"
PASSAGE = "the harbour crane lifts seven grey containers before the tide turns back towards the open sea again"


def documents(spark, texts, start=0):
    """Documents numbered from ``start``, with extra columns whose names the jobs use, too."""
    return spark.createDataFrame([(start + i, t, "x", None, 0.5) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    """NULL, empty, blank, repeated, very long, multi-line and accented texts."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    return [None, "", " \n ", PASSAGE, PASSAGE, long_text, "a", f"é ñ\t{PASSAGE}\n\n  ß", "<|endoftext|> tail", "\x00\x1c x"]
