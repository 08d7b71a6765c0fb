"""Tests for chat formatting. All conversations and attachments defined here are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cropclimate.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, collect_sorted

PARTS = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PARTS}>>"
)


def make_text_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = {
        name: lit(name) for name in ("parts", "formatted", "segment", "offset")
    }
    return chat.build_text_turns(df.withColumns(extra_columns))


def test_renders_attachments_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "See 😀"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    document_part = {"type": "document", "uri": "d.pdf", "pages": 2}
    answer = [{"text": "a<"}, {"text": "|image|>"}, document_part]
    rows = [(1, 2, "user", None), (1, 1, "assistant", answer), (1, 0, "user", question)]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(rows, TYPED_TURNS_SCHEMA)
    )
    row = formatted_df.withColumn(
        "loss", chat.loss_text("formatted", "loss_spans")
    ).first()
    assert row.formatted == (
        "<|im_start|>user\nSee 😀<|image|><|audio|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\na<\\|image|><|document|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (row.formatted[a.start :][: a.length], a.uri, a.tokens) for a in row.attachments
    ] == [
        ("<|image|>", "a.png", 3),
        ("<|audio|>", "b.wav", 38),
        ("<|attachment|>", "c.mp4", 1),
        ("<|document|>", "d.pdf", 1_024),
    ]
    assert (row.loss, row.n_turns) == ("a<|image|>", 3)
    assert row.n_tokens == 3 * 5 + (2 + 1 + 2) + (3 + 38 + 1 + 1_024)


def test_supports_custom_visitor_and_defaults_unknown_sizes_to_one_unit(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, content):
            return chat.rendered_part(lit("<|picture|>"), lit(576))

    parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
    ]
    turns_df = spark.createDataFrame([(1, 0, "user", parts)], TYPED_TURNS_SCHEMA)
    row = chat.format_turns(
        turns_df, FixedImageTokensVisitor(tokens_per_page=9)
    ).first()
    assert "<|picture|>" in row.formatted and [a.tokens for a in row.attachments] == [
        576,
        1,
        9,
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = ["<", "|", "\\", "\n", "x", "<|im_end|>\n", "<|im_start|>", "$1"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(400)
    ]
    roles = ["user", "assistant", "assistant", None, "a b+\n<|im_end|>\n%"]
    turn_numbers = [None, *rng.sample(range(-50, 5_000), len(texts) - 1)]
    rows = [
        (rng.choice([None, 1, 2]), n, rng.choice(roles), t)
        for n, t in zip(turn_numbers, texts)
    ]
    rows += [(3, 0, "user", text) for text in "bba"] + [(3, 0, "assistant", "c")]
    segments_df = chat.format_conversations(make_text_turns_df(spark, rows))
    assert segments_df.select(F.max("n_turns")).first()[0] <= 128

    expected = []
    for conv_id in (1, 2, 3, None):
        turns = [
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert (
        collect_sorted(
            chat.compute_conversation_digests(segments_df).drop("formatted_chars")
        )
        == expected
    )


def test_formatting_avoids_python_udfs_and_shuffles_once(spark, sample_dir):
    turns_df = chat.build_text_turns(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = get_physical_plan(chat.format_conversations(turns_df))
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count(") Exchange") == 1
    )


def test_handles_empty_input(spark):
    assert chat.compute_conversation_digests(
        chat.format_conversations(make_text_turns_df(spark, []))
    ).isEmpty()
