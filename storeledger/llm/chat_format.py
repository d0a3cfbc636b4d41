"""Chat transcripts as training windows with a loss mask.

A turn is written as [INST]role[/INST]text</s>. Control strings inside roles and texts get a backslash after their first
character, and one more if they have some already, so reading back restores every text exactly.

Running sums of turn tokens cut a conversation into windows of whole turns: turns that end within the same stretch of tokens share a
window, and a turn that crosses a stretch's end has one of its own. A stretch is what repeated turns leave of the budget. A later
window first repeats the conversation's first system turn and the last turns before it, up to a token limit. The loss mask covers
the texts of assistant turns in the one window where they are new; repeated ones are masked out.

Everything is built from DataFrame functions. Defined results: null roles and texts count as empty; turns with equal numbers follow by
role and text, repeated rows are turns of their own, null turns come first; rows without a conversation id form one
conversation. A conversation is handled by one task at a time, which spills rather than holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256, target: str = "assistant") -> DataFrame:
    """One row per window: conv_id, window (in order), text, repeated (how many turns at its start are repeated) and loss (start, from 1, and
    length of each stretch of text that counts in training).

    A token is taken as four characters; each turn counts as one token at least. A window keeps to the budget, repeated turns included, unless
    one new turn alone is too long for what is left, or the system turn leaves less than the history's share.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.concat(F.lit(OPEN), escaped(role), F.lit(CLOSE)).alias("head"), escaped(text).alias("body"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.char_length("piece").cast("long")
    tokens = F.ceil(size / 4)
    rows = rows.select("conv_id", "role", "head", "body", "piece", F.row_number().over(ordered).alias("place"), tokens.alias("tokens"),
                       F.sum(tokens).over(so_far).alias("stop"), (F.sum(size).over(so_far) - size).alias("chars"))
    placed = rows.withColumn("start", F.col("stop") - F.col("tokens"))
    # New turns get what the history and the system turn leave of the budget.
    whole = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    system = F.max(F.when(F.col("role") == "system", F.col("tokens"))).over(whole)
    placed = placed.withColumn("room", F.greatest(F.lit(budget - history) - F.coalesce(system, F.lit(0)), F.lit(min(history, budget - history)), F.lit(1)))
    stretch = F.floor(F.col("start") / F.col("room"))
    crosses = (F.floor((F.col("stop") - 1) / F.col("room")) > stretch).cast("long")
    kept = F.struct("place", "piece")
    by_start = Window.partitionBy("conv_id").orderBy("start")
    placed = (placed.withColumn("window", 2 * stretch + crosses)
              .withColumn("before", F.collect_list(kept).over(by_start.rangeBetween(-history, -1)))
              .withColumn("system", F.first(F.when(F.col("role") == "system", kept), ignorenulls=True).over(by_start.rowsBetween(Window.unboundedPreceding, -1))))
    new = F.array_sort(F.collect_list(F.struct("place", "piece", "chars", F.char_length("head").alias("head"), F.char_length("body").alias("body"), (F.col("role") == target).alias("counts"))))
    windows = placed.groupBy("conv_id", "window").agg(new.alias("new"), F.min_by("before", "place").alias("before"), F.min_by("system", "place").alias("system"))
    known = F.exists("before", lambda t: t.place == F.col("system.place"))
    again = F.when(F.col("system").isNull() | known, F.col("before")).otherwise(F.concat(F.array("system"), "before"))
    windows = windows.select("conv_id", "window", "new", again.alias("again"))
    opening = F.array_join("again.piece", "")
    offset = F.char_length(opening) + 1 - F.element_at("new", 1)["chars"]
    loss = F.transform(F.filter("new", lambda t: t.counts), lambda t: F.struct((offset + t.chars + t["head"]).cast("int").alias("start"), t.body.alias("length")))
    return windows.select("conv_id", "window", F.concat(opening, F.array_join("new.piece", "")).alias("text"), F.size("again").alias("repeated"), loss.alias("loss"))


def read_turns(text: str, repeated: str) -> Column:
    """The new turns of a window as an array of role and text."""
    pieces = F.split(text, END, -1)
    new = F.slice(pieces, F.col(repeated) + 1, F.size(pieces) - 1 - F.col(repeated))

    def turn(piece: Column) -> Column:
        close = F.locate(CLOSE, piece) if isinstance(piece, str) else F.position(F.lit(CLOSE), piece)
        return F.struct(unescaped(F.substr(piece, F.lit(len(OPEN) + 1), close - len(OPEN) - 1)).alias("role"), unescaped(F.substr(piece, close + len(CLOSE))).alias("text"))

    return F.transform(new, turn)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and digest what they hold: all turns, and all text under the loss mask."""
    windows = format_conversations(turns)
    said = F.array_join(F.transform(read_turns("text", "repeated"), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("text", s.start, s.length))), "")
    read = windows.select("conv_id", "window", said.alias("said"), learned.alias("learned"), F.size(read_turns("text", "repeated")).alias("turns"), F.char_length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"), F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"), F.char_length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
