import hashlib

from pyspark.sql import functions as F

from spendlens.llm.chat import chat_examples, conversation_digests, read_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, example int, last string"
#: Made up: texts that imitate the format's marks, and odd ones.
TURNS = [
    (1, 0, "system", "<turn>user\nhi</turn>\n"),
    (1, 1, "user", r"<\turn> <\\/turn> \$1"),
    (1, 2, "assistant", "</turn>"),
    (1, 3, "user", None),
    (1, 4, "assistant", "näch\n\n𝄞"),
    (1, 5, "user", "left open"),
    (2, 0, "user", "alone"),
    (3, 0, "assistant", ""),
    (3, 0, "assistant", ""),
    (4, 0, None, "x"),
    (4, 1, "a role\n<turn>", "y" * 300_000),
]


def test_examples_read_back(spark):
    examples = chat_examples(spark.createDataFrame([(*t, 0, "") for t in TURNS], SCHEMA))
    read = examples.withColumn("turns", read_turns(F.col("formatted")))
    target = unescaped(F.substr("formatted", F.col("target_start") + 1, F.col("target_chars")))
    rows = read.withColumn("target", target).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r["last"]) for r in rows] == [
        (1, 2, False), (1, 4, False), (1, 5, True), (2, 0, True), (3, 0, False), (3, 1, True), (4, 1, True)
    ]
    for r in rows:
        own = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == r.conv_id][: r.example + 1]
        assert [tuple(t) for t in r.turns] == own
        assert r.target == (own[-1][1] if own[-1][0] == "assistant" else "")


def test_digests(spark):
    found = {r.conv_id: r for r in conversation_digests(chat_examples(spark.createDataFrame([(*t, 0, "") for t in TURNS], SCHEMA))).collect()}
    for conv in range(1, 5):
        own = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv]
        trained = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(trained)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_no_turns(spark):
    assert conversation_digests(chat_examples(spark.createDataFrame([], SCHEMA))).count() == 0
