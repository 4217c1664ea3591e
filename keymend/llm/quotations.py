"""Reconstruct chat conversations from email or forum messages that quote each other.

A message has a ``channel`` (a mailing list, topic or mailbox of any size), a chronological
``position``, a ``role`` and a ``text``. Replies are inferred from quotes alone: lines prefixed with one
``>`` per nesting level. Quoted text is matched by sentence, ignoring case and whitespace, so quotes
may be rewrapped, trimmed or interleaved with inline replies.

Null channels form their own group, null positions sort last, and position ties are broken by message
hash. Null text is treated as empty, and null roles are preserved. Identical rows are deduplicated.
Long texts are not truncated, other columns are ignored, and empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
)

from keymend.llm.frames import materialize_and_clean_shuffles
from keymend.llm.words import collapse_whitespace
from keymend.operators.chains import follow_chains
from keymend.operators.joins import skew_join

QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
CODE_FENCE_PATTERN = r"(?m)(?=^```)"
SENTENCE_END_PATTERN = r"\n|(?<=[.!?])[ \t]"

# ChatML template for one turn, and the fallback for a null role.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and assign it a ``conversation`` and a zero-based ``turn``.

    The parent is the earlier message in the channel that originated the most quoted text at the
    shallowest quote depth with a match, so nested quotes act as a fallback when a message is missing.
    If several messages contain the same text, one whose own quote matches the nested quote is preferred.
    ``replies_to`` is the parent's position, or null. The first reply continues the conversation,
    and each later reply starts a new one. The conversation id is the hash of its first message.
    """
    parsed = materialize_and_clean_shuffles(_parse_messages(messages))
    parents = materialize_and_clean_shuffles(_find_parents(parsed))
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("message"))
    edges = first_replies.selectExpr("message.name AS node", "parent.name AS next")
    chains = follow_chains(materialize_and_clean_shuffles(edges)).withColumnRenamed(
        "node", "name"
    )
    return (
        parsed.select("channel", "message.*", "role", "text")
        .join(
            parents.selectExpr("message.name", "parent.position AS replies_to"),
            "name",
            "left",
        )
        .join(chains, "name", "left")
        .selectExpr(
            "channel",
            "lower(hex(coalesce(end, name))) AS conversation",
            "coalesce(hops, 0) AS turn",
            "position",
            "replies_to",
            "role",
            "text",
        )
    )


def format_chats(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Collect each conversation's ``turns`` in reply order and render them as ChatML in ``chat``.

    Long conversations are split into rows numbered by ``part``, so no row is too large for a task.
    """
    part = floor(col("turn") / turns_per_part).cast("int").alias("part")
    sorted_turns = sort_array(
        collect_list(struct("turn", "position", "replies_to", "role", "text"))
    )
    chats = turns.groupBy("channel", "conversation", part).agg(
        sorted_turns.alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return format_string(
            TURN_TEMPLATE, coalesce(turn["role"], lit(UNKNOWN_ROLE)), turn["text"]
        )

    return chats.withColumn("chat", array_join(transform("turns", render_turn), ""))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into a time-ordered ``message`` key, unquoted ``text`` and passages by depth (``levels``)."""
    deduplicated = (
        messages.select("channel", "position", "role", "text")
        .fillna({"text": ""})
        .distinct()
    )
    message_hash = unhex(
        md5(to_json(struct("channel", col("position").cast("string"), "role", "text")))
    )
    message_key = struct(
        isnull("position").alias("undated"), "position", message_hash.alias("name")
    )
    with_lines = deduplicated.select(
        "channel",
        message_key.alias("message"),
        "role",
        _parse_lines(col("text")).alias("lines"),
    )
    with_lines = with_lines.withColumn("lines", _drop_attributions(col("lines")))

    unquoted_text = array_join(
        F.filter("lines", lambda line: line["depth"] == 0)["body"], "\n"
    )
    text = btrim(regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit(" \t\n"))
    depths = array_sort(array_distinct(col("lines.depth")))
    levels = transform(
        depths,
        lambda depth: struct(
            depth.alias("depth"), _extract_passages(depth).alias("passages")
        ),
    )
    non_empty_levels = F.filter(levels, lambda level: size(level["passages"]) > 0)
    return with_lines.select(
        "channel",
        "message",
        "role",
        text.alias("text"),
        non_empty_levels.alias("levels"),
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line's quote ``depth`` and ``body``. Lines in fenced code blocks are never quotes."""

    def parse_block(block: Column, block_index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            quote_prefix = when(
                block_index % 2 == 0, regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            depth = length(translate(quote_prefix, " \t", ""))
            return struct(
                depth.alias("depth"),
                substr(line, length(quote_prefix) + 1).alias("body"),
            )

        return transform(
            split(regexp_replace(block, r"\r?\n\z", ""), r"\r?\n"), parse_line
        )

    return flatten(
        transform(split(concat(lit("\n"), text), CODE_FENCE_PATTERN), parse_block)
    )


def _drop_attributions(lines: Column) -> Column:
    """Drop attribution lines ("Ann wrote:") that precede a deeper quote, allowing one blank line between."""

    def should_keep(line: Column, index: Column) -> Column:
        next_line = get(lines, index + 1)
        line_after_next = get(lines, index + 2)
        next_depth = when(
            trim(next_line["body"]) == "", line_after_next["depth"]
        ).otherwise(next_line["depth"])
        return ~(
            (coalesce(next_depth, lit(0)) > line["depth"])
            & line["body"].rlike(ATTRIBUTION_PATTERN)
        )

    return F.filter(lines, should_keep)


def _extract_passages(depth: Column) -> Column:
    """Return the ``hash`` and ``length`` of each distinct normalized sentence at the given quote depth."""

    def normalize_line(line: Column) -> Column:
        has_text_at_depth = (line["depth"] == depth) & (trim(line["body"]) != "")
        return when(
            has_text_at_depth, collapse_whitespace(btrim(line["body"], lit(" \t")))
        ).otherwise("\n")

    unwrapped = lower(array_join(transform("lines", normalize_line), " "))
    sentences = array_remove(
        transform(split(unwrapped, SENTENCE_END_PATTERN), lambda x: trim(x)), ""
    )
    return transform(
        array_distinct(sentences),
        lambda sentence: struct(
            xxhash64(sentence).alias("hash"), length(sentence).alias("length")
        ),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each ``message``, omitting messages that have none.

    Each passage is matched on up to two join keys: the passage alone, and combined with the first
    passage of the next deeper level. Each key maps only to the earliest message that wrote it, so
    passages shared by many messages cause no join fan-out.
    """

    def add_context(level: Column, index: Column) -> Column:
        return level.withField(
            "context", get("levels", index + 1)["passages"][0]["hash"]
        )

    levels = parsed.select(
        "channel", "message", inline(transform("levels", add_context))
    )
    passages = levels.select(
        "channel", "message", "depth", "context", inline("passages")
    )
    keyed_passages = passages.withColumn(
        "nested", expr("explode(nvl2(context, array(false, true), array(false)))")
    )
    join_key = xxhash64(
        isnull("channel"), "channel", "hash", when(col("nested"), col("context"))
    )
    keyed_passages = keyed_passages.select(
        join_key.alias("key"), "message", "depth", "length", "nested"
    )

    originals = (
        keyed_passages.filter("depth = 0")
        .groupBy("key")
        .agg(F.min("message").alias("parent"))
    )
    matches = skew_join(keyed_passages.filter("depth > 0"), originals, "key").filter(
        "parent < message"
    )
    candidates = matches.groupBy("message", "parent", "depth", "nested").agg(
        F.sum("length").alias("length")
    )
    best_candidate = F.max(struct(-col("depth"), "length", "nested", "parent"))
    return candidates.groupBy("message").agg(best_candidate["parent"].alias("parent"))
