"""Chat formatting with quote-based reply linking, using only built-in Spark functions.

Users reply to an earlier message by quoting it with ``>``. Quoted passages are normalised, hashed and joined to their
source messages. This identifies each message's parent, so quotes can be stripped and the conversation rendered in reply
order. Linking and ordering use only hashes and numbers; text is shuffled only to assemble the output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.llm.reply_order import in_reply_order
from taktline.llm.tasks import settle, sanitize_text
from taktline.operators.joins import broadcast_if_small
from taktline.operators.running import as_of_join, cumulative_aggregate

# Treat a fenced code block as one line, so that its prompts are not mistaken for quotes.
_LINE = r"(?dms)^```.*?(?:^```[^\n]*|\z)|^[^\n]*"
_QUOTE_MARKS = r"^ {0,3}>[> \t]*"
_ATTRIBUTION = r"(?iu)\b(wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s+|\n[ \t]*\n"
_MESSAGE_KEYS = ["thread", "identity"]


def link_replies(conversations: DataFrame, min_match: float = 0.25) -> DataFrame:
    """Link each message to the message it replies to.

    Returns one row per message: ``conv_id``, ``position`` and ``depth`` in reply order, ``turn``, ``role``, ``text``
    with quotes stripped, ``reply_to`` (the parent's turn) and ``linked_by``.

    A quote links to the earlier message in its conversation that matches the largest fraction of it, at least
    ``min_match``; ties go to the latest. The outermost matched quote determines the message's parent (``quote``). A
    nested quote determines the parent of the message quoted one level up, unless that message's own quote already does
    (``nested_quote``). Any other message replies to the previous one (``sequence``). Unmatched quotes are also
    stripped, along with their attribution lines.

    Duplicate rows count as one message. Distinct messages in the same turn are ordered by hash, and null turns sort
    first. Rows with a null ``conv_id`` form one conversation. Null text is treated as empty; a null role stays null.
    """
    identity = F.struct(
        "turn",
        F.xxhash64(F.col("role").isNull(), "role", sanitize_text()).alias("digest"),
    )
    messages = conversations.select(
        F.struct("conv_id").alias("thread"),
        identity.alias("identity"),
        "role",
        sanitize_text(),
    )
    distinct_keys = (
        messages.select(*_MESSAGE_KEYS)
        .distinct()
        .withColumn("message", F.lit(1).cast("long"))
    )
    message_numbers = settle(
        cumulative_aggregate(
            distinct_keys, ["message"], F.sum, ["identity"], ["thread"]
        )
    )

    parsed = _with_lines(messages)
    link_type = "CASE WHEN link.own THEN 'quote' WHEN NOT link.own THEN 'nested_quote' WHEN message > 1 THEN 'sequence' END"
    reply_tree = message_numbers.join(
        _quoted_parents(parsed, message_numbers, min_match),
        ["thread", "message"],
        "left",
    ).selectExpr(
        *_MESSAGE_KEYS,
        "identity.turn",
        "message",
        "nvl(link.parent, message - 1) AS parent",
        f"{link_type} AS linked_by",
    )
    ordered = in_reply_order(settle(reply_tree))

    unquoted_text = F.regexp_replace(
        F.btrim(_text_at_quote_level(F.lit(0)), F.lit("\n")), r"\n{3,}", "\n\n"
    )
    text = F.when(
        F.exists("lines", lambda line: line["level"] > 0), unquoted_text
    ).otherwise(F.col("text"))
    bodies = parsed.select(*_MESSAGE_KEYS, "role", text.alias("text")).dropDuplicates(
        _MESSAGE_KEYS
    )
    columns = (
        "thread.conv_id",
        "position",
        "depth",
        "turn",
        "role",
        "text",
        "reply_to",
        "linked_by",
    )
    return bodies.join(ordered, _MESSAGE_KEYS).select(*columns)


def format_conversations(
    conversations: DataFrame, template: str = "<|%s|>\n%s<|end|>\n", part_size: int = 64
) -> DataFrame:
    """Format conversations in reply order with quotes stripped, using ``link_replies``.

    Returns one row per ``conv_id`` and ``part``: ``n_messages``, ``n_quote_links``, the ``text`` with each role and
    message rendered by ``template``, and an ``outline`` of the reply structure. Conversations are split into parts of
    at most ``part_size`` messages to bound row size. A null role is rendered as ``unknown``.
    """
    entry = F.struct("position", "turn", "role", "reply_to", "depth", "linked_by")
    line = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    parts = (
        link_replies(conversations)
        .groupBy("conv_id", F.expr(f"(position - 1) div {part_size:d} AS part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(entry.alias("entry"), line.alias("line")))
            ).alias("messages")
        )
    )
    return parts.selectExpr(
        *("conv_id", "part", "bigint(size(messages)) AS n_messages"),
        "bigint(size(filter(messages.entry.linked_by, by -> by != 'sequence'))) AS n_quote_links",
        *("array_join(messages.line, '') AS text", "messages.entry AS outline"),
    )


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add a ``lines`` array with each line's quote ``level`` and ``text``, excluding quote attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(
            level.alias("level"), F.regexp_replace(line, _QUOTE_MARKS, "").alias("text")
        )

    def is_attribution(line: Column, index: Column) -> Column:
        next_line = F.get("raw", index + 1)
        after_next = F.get("raw", index + 2)
        level = F.when(
            (next_line["level"] == line["level"]) & (F.trim(next_line["text"]) == ""),
            after_next["level"],
        )
        return (F.coalesce(level, next_line["level"], F.lit(0)) > line["level"]) & line[
            "text"
        ].rlike(_ATTRIBUTION)

    lines = F.regexp_extract_all(
        F.replace("text", F.lit("\r\n"), F.lit("\n")), F.lit(_LINE), 0
    )
    parsed = messages.withColumn("raw", F.transform(lines, parse_line))
    return parsed.withColumn(
        "lines", F.filter("raw", lambda line, index: ~is_attribution(line, index))
    ).drop("raw")


def _text_at_quote_level(level: Column) -> Column:
    """Return the text at one quote level, replacing lines at other levels with empty lines."""
    return F.array_join(
        F.transform("lines", lambda line: F.when(line["level"] == level, line["text"])),
        "\n",
        "",
    )


def _hash_passages(levels: DataFrame) -> DataFrame:
    """Hash the lines and sentences at each ``level``. Sentences still match when a quote has been re-wrapped."""
    passages = F.array_union(F.split("said", "\n"), F.split("said", _SENTENCE_END))
    normalised = F.trim(F.regexp_replace("piece", r"[^\p{L}\p{N}]+", " "))
    return (
        levels.select(
            *_MESSAGE_KEYS,
            "level",
            F.lower(_text_at_quote_level(F.col("level"))).alias("said"),
        )
        .select(*_MESSAGE_KEYS, "level", F.explode(passages).alias("piece"))
        .where(F.col("piece").rlike(r"[\p{L}\p{N}]"))
        .select(
            *_MESSAGE_KEYS,
            "level",
            F.xxhash64("thread", normalised).alias("passage"),
            F.length(normalised).alias("chars"),
        )
    )


def _quoted_parents(
    parsed: DataFrame, message_numbers: DataFrame, min_match: float
) -> DataFrame:
    """Return a ``link`` per quote-linked message: its ``parent`` and whether that came from its ``own`` quote."""
    quote_levels = F.explode(F.array_remove(F.array_distinct("lines.level"), 0))
    with_quotes = parsed.where(F.col("text").contains(">")).withColumn(
        "level", quote_levels
    )
    quoted = settle(
        _hash_passages(with_quotes)
        .join(message_numbers, _MESSAGE_KEYS)
        .drop("identity")
    )
    unquoted = _hash_passages(parsed.withColumn("level", F.lit(0)))
    sources = unquoted.join(
        broadcast_if_small(quoted.select("passage")), "passage", "left_semi"
    ).join(message_numbers, _MESSAGE_KEYS)
    sources = settle(sources.selectExpr("passage", "message AS source"))
    probes = quoted.withColumn("before", F.col("message") - 1)
    matches = as_of_join(
        probes, sources, on="passage", at="before", version="source", row_id="level"
    )

    chars_by_source = matches.groupBy("thread", "message", "level", "source").agg(
        F.sum("chars").alias("chars")
    )
    best = F.expr("max(if(source IS NULL, NULL, struct(chars, source))) AS best")
    best_matches = chars_by_source.groupBy("thread", "message", "level").agg(
        best, F.sum("chars").alias("total")
    )
    level_window = Window.partitionBy("thread", "message").orderBy("level")
    return (
        best_matches.where(F.col("best.chars") >= min_match * F.col("total"))
        .withColumn(
            "quoter", F.coalesce(F.lag("best.source").over(level_window), "message")
        )
        .where("best.source < quoter")
        .selectExpr(
            "thread",
            "quoter",
            "struct(quoter = message AS own, best.source AS parent) AS link",
        )
        .groupBy("thread", F.col("quoter").alias("message"))
        .agg(F.max("link").alias("link"))
    )
