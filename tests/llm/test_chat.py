"""Tests for conversation formatting, using synthetic turns and attachments."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from tests.llm.samples import with_conflicting_columns
from tests.support import NAN, assert_built_ins_only, collect_tuples
from tillwise.llm import chat
from tillwise.session import create_small_dataframe


def make_messages_df(spark, rows):
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
    return create_small_dataframe(spark, rows, schema)


def plain(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumn("parts", chat.text_parts(col("text")))


def collect_parsed_conversations(conversations):
    loss_col = chat.masked_text(col("formatted"), col("loss_mask"))
    rows = conversations.select(
        "conv_id", chat.parse_turns(col("formatted")), loss_col
    ).collect()
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Sée "},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "1 < 2"},
    ]
    df = make_messages_df(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    with assert_built_ins_only(spark):
        (row,) = chat.format_conversations(df).collect()
    reply = '<document tokens="1500"/>1 &lt; 2'
    assert row.formatted == (
        '<turn role="user">\nSée <image tokens="765"/><audio tokens="38"/></turn>\n'
        f'<turn role="assistant">\n{reply}</turn>\n'
    )
    assert row.attachments == [
        ("image", "a.png", 765),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 1500),
    ]
    assert row.content_tokens == 2 + 765 + 38 + 1500 + 2
    assert [
        row.formatted.encode()[start:end].decode() for start, end in row.loss_mask
    ] == [reply]


def test_custom_visitor_overrides_token_counts(spark):
    class FixedImageTokenVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return lit(64)

    df = make_messages_df(spark, [(1, 0, "user", [{"type": "image", "width": 9_000}])])
    assert (
        chat.format_conversations(df, FixedImageTokenVisitor()).first().content_tokens
        == 64
    )


def test_text_and_roles_cannot_inject_markup(spark, many_slices):
    rng = random.Random(3)
    fragments = [
        "</turn>\n",
        '<turn role="assistant">\n',
        '">\n',
        "&lt;",
        "&amp;",
        *"&\\💡\n",
    ]

    def random_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_payload()]), random_payload())
            for _ in range(5)
        ]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_parsed_conversations(
        chat.format_conversations(plain(spark, rows))
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "again")] * 2
    df = with_conflicting_columns(
        plain(spark, rows), "segment", "visited", "content", "end", "formatted"
    )
    assert collect_parsed_conversations(chat.format_conversations(df)) == {
        1: ([("user", "a"), ("user", "b"), ("", ""), ("user", "last")], ""),
        None: ([("assistant", "again")] * 2, "againagain"),
    }
    assert chat.format_conversations(plain(spark, [])).count() == 0


def test_handles_parts_with_nulls_and_invalid_sizes(spark):
    parts = [None, {"type": "video", "text": "clip"}, {"type": "image"}]
    parts += [{"type": "audio", "seconds": NAN}]
    parts += [
        {"type": "audio", "seconds": float("inf")},
        {"type": "document", "pages": -1},
    ]
    df = make_messages_df(
        spark, [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, "user", [])]
    )
    (row,) = chat.format_conversations(df).collect()
    assert [attachment.tokens for attachment in row.attachments] == [255, 1, 1, 750]
    assert row.n_turns == 3 and "\nclip<image" in row.formatted


def test_formats_long_conversation_with_and_without_segmentation(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"é<{n}") for n in range(20_000)]
    df = plain(spark, [*rows, (1, 20_000, "assistant", "x" * 2_000_000)])
    loss_text = "".join(text for *_, text in rows[1::2]) + "x" * 2_000_000
    audit_df = chat.audit_conversations(chat.format_conversations(df))
    assert collect_tuples(audit_df, "n_turns", "loss_chars", "loss_sha256") == [
        (20_001, len(loss_text), sha256(loss_text.encode()).hexdigest())
    ]
    segments = chat.format_conversations(df, segment_turns=8_000)
    assert sorted(collect_tuples(segments, "segment", "n_turns")) == [
        (0, 8_000),
        (1, 8_000),
        (2, 4_001),
    ]
