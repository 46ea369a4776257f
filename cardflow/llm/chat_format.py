"""Chat formatting: conversations as training text that parses back exactly.

The template wraps each turn in marks:

    <|im_start|>ROLE
    TEXT<|im_end|>

Every conversation is rendered, parsed again by a deterministic parser, and
compared with its source turns.  Where they differ, because a text holds
control strings, those strings are escaped and the check runs again.  Most
texts are therefore printed as they are.

An escape puts a backslash behind the first character of a control string:
`<|im_end|>` becomes `<\\|im_end|>`.  A string that already looks escaped gets
one more backslash, so removing one backslash always restores the text.  Role
names have their backslashes and line ends escaped, because a line end closes
the role.

Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# The template's marks and those of other common chat templates, which a
# tokenizer may also turn into control tokens: first character, then the rest.
CONTROL = (r"(\|[A-Za-z_]+\|>|/?s>|</?SYS>>|/?SYS>>|/?INST\])")
RAW = r"([<\[])(\\*)" + CONTROL
ESCAPED = r"([<\[])\\(\\*)" + CONTROL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, RAW, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    doubled = F.replace(role, F.lit("\\"), F.lit("\\\\"))
    return escape(F.replace(doubled, F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # A pair of backslashes is read before the n behind it, by way of a mark
    # that the doubled form can't hold.
    marked = F.replace(unescape(role), F.lit("\\\\"), F.lit("\\0"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\\0"), F.lit("\\"))


def render(turns: Column, escaped: bool) -> Column:
    """One text from an array of (role, text) structs."""
    body = (lambda t: escape(t["text"])) if escaped else (lambda t: t["text"])
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), _escape_role(t["role"]), F.lit("\n"), body(t), F.lit(END + "\n"))), "")


def parse(rendered: Column) -> Column:
    """The (role, text) structs of a rendered conversation.

    Turns begin at start marks.  A turn's role runs to the first line end and
    its text to the end mark that closes the turn.
    """
    turns = F.filter(F.split(rendered, r"<\|im_start\|>"), lambda _, i: i > 0)

    def one(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        start = F.length(role) + 2
        size = F.length(turn) - F.length(role) - 1 - len(END + "\n")
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(F.substr(turn, start, size)).alias("text"))

    return F.transform(turns, one)


def has_raw_control(turns: Column) -> Column:
    """Whether a text holds a string that a tokenizer would read as control."""
    return F.exists(turns, lambda t: t["text"].rlike(r"[<\[]" + CONTROL))


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns): each conversation's text, and the turns parsed from it.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  Turns
    go by ``turn``, equal ones by role and text; repeated rows are repeated
    turns.  A null role or text counts as empty.  Rendering fails with an error
    if a conversation can't be read back, which the escape rules out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    source = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
              .select("conv_id", F.transform("rows", lambda r: F.struct(
                  r["role"].alias("role"), r["text"].alias("text"))).alias("source")))
    plain = source.withColumn("plain", render(F.col("source"), escaped=False))
    intact = ~has_raw_control(F.col("source")) & (parse(F.col("plain")) == F.col("source"))
    formatted = plain.select("conv_id", "source", F.when(intact, F.col("plain")).otherwise(
        render(F.col("source"), escaped=True)).alias("formatted"))
    parsed = formatted.withColumn("turns", parse(F.col("formatted")))
    return parsed.select("conv_id", "formatted", F.when(
        F.col("turns") == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.concat(F.lit("conversation doesn't parse back: "),
                               F.col("conv_id").cast("string")))).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives back.

    Texts of assistant turns carry the loss; roles, marks and other turns don't.
    """
    trained = F.array_join(F.transform(
        F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_conversations(rows).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
