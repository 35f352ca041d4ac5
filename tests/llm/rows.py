"""Small documents for the tests, all made up."""

from pyspark.sql import types as T

STORY = "the small boat left the harbour at dawn and came back with the evening tide full of fish"
LONG = " ".join(f"word{i % 977} of{i}" for i in range(60_000))
SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in ("kept", "key", "score", "version", "wanted_id", "node", "rows", "content")]
)
ODD = [
    (1, STORY),
    (2, STORY),
    (2, STORY),
    (3, None),
    (4, ""),
    (5, "  \n\t "),
    (None, STORY + " again"),
    (None, None),
    (6, LONG),
    (7, "x" * 100_000),
    (8, "É\x00 ß <|endoftext|> \U0001f600 I'm 'S"),
    (-9, "two words"),
]


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, *["x"] * (len(SCHEMA) - 2)) for row in rows], SCHEMA)


def white_space_free(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    return [word for word in lower.split(" ") if word]
