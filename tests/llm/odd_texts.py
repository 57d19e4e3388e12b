"""Small texts made up for the tests, odd ones among them."""

LONG = "one two three four five six seven eight nine ten eleven twelve " * 400
TEXTS = [
    None, "", " \n\t ", "Word", "word", "The cat sat on the mat.\nThe cat sat on the mat.\nNo.", LONG, LONG.upper(), LONG + "x",
    "a  b\n  c \n\n d\t", "Élan É élan naïve 你好 🙂🙂", "élan É élan naïve 你好 🙂🙂", "x" * 30_000, "it's 12,5 %  　 wide\x1c.",
    "###$$$ " * 30, "<|endoftext|> is text", "Word",
]


def documents(spark, texts=TEXTS):
    """A table of ``texts`` with ids from 0, other columns holding nulls, and names that operators use too."""
    rows = [(i, t, None, "site", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept boolean, n_words long")


def empty(spark):
    return documents(spark).where("false")
