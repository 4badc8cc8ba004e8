"""Format chat logs as training text and deduplicate cumulative snapshots, using only SQL functions.

Many services log the full history with every reply, so a conversation of ten exchanges arrives as
ten snapshots, each a prefix of the next. Training on all of them would repeat the first turn ten
times. A rolling hash over each conversation's turns fingerprints every prefix, and an anti-join
drops conversations whose full hash matches a proper prefix of another before any text is rendered.

Input rows have `conv_id`, an integer `turn`, `role` and `text`; other columns are ignored. Exact
duplicates are dropped. Distinct rows with the same turn number are all kept, ordered by hash. A
null turn number defaults to the last one in the first part, which is the end of a typical
conversation. Rows with a null id form one conversation. A null text defaults to an empty string,
and a null role to `unknown`.

Conversations are split into parts of consecutive turns, so a very long conversation is distributed
across tasks and never collected into a single value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import literal, aliased_columns
from filinglake.workspace import materialize, release

TURNS_PER_PART = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `after_role`, text, `closing` and `between`.

    Defaults to ChatML. Loss is computed only on the text and closing of `trained_role` turns.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations, dropping proper prefixes and keeping the smallest id among duplicates.

    Returns one row per `conv_id` and zero-based `part`. A part spans up to `part_turns` turn
    numbers, so a typical conversation fits in one row. Each row has `n_turns`, `n_copies` (how
    often the conversation occurs in the log), `text` and `trained_spans` (the code point ranges
    [`start`, `stop`) on which to compute the loss). Template markers inside a role or text are
    escaped by inserting a space, so content cannot inject a turn.
    """
    keyed = _split_into_parts(turns, part_turns)
    parts = keyed.groupBy("place").agg(
        *aliased_columns(
            turns="sort_array(collect_set(struct(turn, digest, role, text)))"
        )
    )
    role = _escape_template_markers("t.role", template)
    text = _escape_template_markers("t.text", template)
    render_sql = f"""transform(turns, t -> struct(
        concat({literal(template.opening)}, {role}, {literal(template.after_role)}) AS head,
        concat({text}, {literal(template.closing)}) AS body,
        t.role = {literal(template.trained_role)} AS trained))"""
    deduped = parts.join(_select_maximal_parts(keyed), "place").withColumn(
        "turns", F.expr(render_sql)
    )
    turn_sql = f"concat(t.head, t.body, {literal(template.between)})"
    return deduped.selectExpr(
        "place.conv_id",
        "part",
        "size(turns) AS n_turns",
        "n_copies",
        f"array_join(transform(turns, t -> {turn_sql}), '') AS text",
        f"{_loss_mask_spans(gap=len(template.between))} AS trained_spans",
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `digest` and a part key, `place`, that sorts in turn order.

    The key is a struct, which makes joins null-safe on the id. Each range of turn numbers is one
    part, unless duplicate turn numbers skew it; then it is split by turn and digest range.
    """
    numbered = turns.withColumn("turn", F.coalesce("turn", F.lit(part_turns - 1)))
    filled = numbered.selectExpr(
        f"struct(conv_id, turn DIV {part_turns} AS number) AS stretch",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    skewed_ranges = materialize(
        filled.groupBy("stretch").count().where(f"count > {4 * part_turns}")
    )
    leading_bits = "BIGINT(conv(hex(substr(digest, 1, 4)), 16, 10))"
    salt = f"shiftright({leading_bits} * (count DIV {part_turns}), 32) AS cut"
    key = f"struct(stretch.conv_id, stretch.number, IF(count IS NULL, NULL, turn) AS turn, {salt})"
    return (
        filled.join(skewed_ranges, "stretch", "left")
        .withColumn("digest", F.expr("unhex(md5(length(role) || ':' || role || text))"))
        .selectExpr(f"{key} AS place", "turn", "digest", "role", "text")
    )


def _select_maximal_parts(turns: DataFrame) -> DataFrame:
    """Materialize `place`, `part` and `n_copies` for each part of the retained conversations."""
    digests = materialize(turns.select("place", "turn", "digest").distinct())
    numbered = _with_running_totals(digests, position=("sum", "1", "+"))
    # 128-bit rolling hash: two independent cumulative XORs of (position, turn) hashes.
    hashed = _with_running_totals(
        numbered.drop("part", "is_last"),
        high=("bit_xor", "xxhash64(position, digest)", "^"),
        low=("bit_xor", "xxhash64(digest, position)", "^"),
    )
    prefixes = materialize(
        hashed.selectExpr(
            "place", "part", "is_last", "struct(position, high, low) AS prefix"
        )
    )
    complete = prefixes.where("is_last").groupBy("prefix")
    complete = complete.agg(
        *aliased_columns(conv_id="min(place.conv_id)", n_copies="count(*)")
    )
    proper_prefixes = prefixes.where("NOT is_last").select("prefix").distinct()
    maximal = complete.join(proper_prefixes, "prefix", "left_anti")
    parts = prefixes.select("place", "part").distinct()
    parts = parts.join(maximal, F.expr("place.conv_id <=> conv_id"))
    parts = materialize(parts.select("place", "part", "n_copies"))
    release(digests, prefixes)
    return parts


def _with_running_totals(turns: DataFrame, **totals: tuple[str, str, str]) -> DataFrame:
    """Add `part`, `is_last` and per-conversation running totals to each turn.

    Each total is specified as (aggregate, value, operator). It is computed within each part, then
    combined with the total of the preceding parts using the operator.
    """
    conv_window = "PARTITION BY place.conv_id ORDER BY place"
    part_window = "PARTITION BY place ORDER BY turn, digest"
    aggs = {
        name: f"{aggregate}({value})" for name, (aggregate, value, _) in totals.items()
    }
    preceding_totals = (
        f"""coalesce({aggregate}({name}) OVER (
            {conv_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS {name}_before"""
        for name, (aggregate, _, _) in totals.items()
    )
    parts = turns.groupBy("place").agg(*aliased_columns(**aggs))
    parts = parts.selectExpr(
        "place",
        *preceding_totals,
        f"row_number() OVER ({conv_window}) - 1 AS part",
        f"lead(false, 1, true) OVER ({conv_window}) AS last_part",
    )
    running_totals = (
        f"{aggs[name]} OVER ({part_window} ROWS UNBOUNDED PRECEDING) {op} {name}_before AS {name}"
        for name, (_, _, op) in totals.items()
    )
    is_last = f"last_part AND lead(false, 1, true) OVER ({part_window}) AS is_last"
    return turns.join(parts, "place").selectExpr(
        *turns.columns, "part", is_last, *running_totals
    )


def _loss_mask_spans(gap: int) -> str:
    """Build SQL for the loss mask spans of the rendered `turns`; `gap` is the separator length."""
    start = "so_far.size + length(t.head)"
    stop = f"{start} + length(t.body)"
    with_span = f"array_append(so_far.spans, struct({start} AS start, {stop} AS stop))"
    return f"""aggregate(
        turns,
        struct(0 AS size, CAST(array() AS ARRAY<STRUCT<start INT, stop INT>>) AS spans),
        (so_far, t) -> struct(
            {stop} + {gap} AS size, IF(t.trained, {with_span}, so_far.spans) AS spans),
        so_far -> so_far.spans)"""


def _escape_template_markers(content: str, template: ChatTemplate) -> str:
    for marker in (template.opening, template.closing):
        if len(marker.strip()) > 1:
            escaped = f"{marker[0]} {marker[1:]}"
            content = f"replace({content}, {literal(marker)}, {literal(escaped)})"
    return content
