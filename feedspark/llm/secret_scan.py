"""Secrets in texts: credentials, access keys and tokens.

Every rule is a regular expression.  What a match must contain gives a
Boolean query over trigrams ("one of these strings, and one of those"), and
an inverted index from the rules' trigrams to documents answers it.  A
rule's expression then runs on the documents that its query leaves.  A rule
without mandatory trigrams runs on every document.  Everything is computed by
Spark's own functions.
"""

from __future__ import annotations

import re._constants as node
import re._parser as parser
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.binding import let
from feedspark.llm.tables import beside, fresh_name, read_corpus


@dataclass(frozen=True)
class Rule:
    """``least`` characters are needed in ``group`` of a match, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A key's text after its first line: up to its last line, or where that is missing, over its header fields and lines of base64.
#: Lines may be quoted or escaped, as in source code.  Possessive loops keep long texts from filling the stack.
KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:[\x20\t\r\n]*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"""(?:(?:[\x20\t\r\n\\"'+,>#*]*+[A-Za-z0-9+/=]{16,}+)++(?:[\x20\t\r\n\\"'+,>#*]++[A-Za-z0-9+/=]++(?![^\r\n\\"']))?+)?+)"""
)
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", 0, 40),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
#: Alternatives that one mandatory string may have before it is cut in two.
MOST_STRINGS = 64


def mandatory_strings(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case strings; every match of ``pattern`` contains one of each set."""
    found: list[frozenset[str]] = []

    def close(run: set[str]) -> set[str]:
        if min(map(len, run)) >= 3:
            found.append(frozenset(run))
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that ``items`` match, or None where these are too many."""
        run = {""}
        for kind, value in items:
            if kind is node.LITERAL:
                part = {chr(value).lower()}
            elif kind is node.SUBPATTERN:
                part = exact(value[3])
            elif kind is node.BRANCH:
                each = [exact(branch) for branch in value[1]]
                part = None if None in each else set().union(*each)
            elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
                part = {chr(c).lower() for _, c in value}
            elif kind is node.MAX_REPEAT and value[:2] == (0, 1):
                part = exact(value[2])
                part = part and part | {""}
            else:
                part = None
            if part is None or len(run) * len(part) > MOST_STRINGS:
                return None
            run = {a + b for a, b in product(run, part)}
        return run

    run = {""}
    for item in parser.parse(pattern):
        part = exact([item])
        if part is None or len(run) * len(part) > MOST_STRINGS:
            run = close(run)
            part = part or {""}
        run = {a + b for a, b in product(run, part)}
    close(run)
    return found


def trigrams(text: str) -> list[str]:
    return [text[i:i + 3] for i in range(len(text) - 2)]


def trigram_index(df: DataFrame, id_col: str, text_col: str, wanted: list[str]) -> DataFrame:
    """Postings (``trigram``, ``doc``) for the wanted trigrams, ignoring case."""
    folded = df.select(F.col(id_col).alias("doc"), F.lower(text_col).alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in wanted)))
    return folded.select("doc", F.explode(held).alias("trigram"))


def candidates(df: DataFrame, id_col: str, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc`` and ``kinds``: the rules whose trigram query the document answers.

    Rules without mandatory trigrams are left out; they apply everywhere.
    """
    queries = {r.kind: strings for r in rules if (strings := mandatory_strings(r.pattern))}
    wanted = sorted({t for query in queries.values() for strings in query for s in strings for t in trigrams(s)})
    # A document has at most as many postings as the rules have trigrams.
    held = trigram_index(df, id_col, text_col, wanted).groupBy("doc").agg(F.collect_set("trigram").alias("held"))
    has = lambda s: F.size(F.array_except(F.array(*map(F.lit, trigrams(s))), "held")) == 0
    answers = lambda query: reduce(and_, (reduce(or_, map(has, sorted(strings))) for strings in query))
    kinds = F.array_compact(F.array(*(F.when(answers(query), F.lit(kind)) for kind, query in queries.items())))
    return held.select("doc", kinds.alias("kinds")).where(F.size("kinds") > 0)


#: The type of a text's spans; sorting them puts them by start, then by rule.
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches of a rule that do not overlap.

    Positions count code points; they add up from the lengths of the matches
    and of the text between them.
    """
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.char_length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    parts = F.arrays_zip(lengths(0).alias("whole"), lengths(rule.group).alias("part"), F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["whole"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(part["part"] >= rule.least, F.array_append(done["all"], span)).otherwise(done["all"])
        return F.struct(end.alias("at"), kept.alias("all"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("all"))
    return F.aggregate(let(parts, lambda p: p), first, place, lambda done: done["all"])


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with one more column ``secrets``: structs of start, order, end and kind, in order.

    Start and end count code points, and the end is exclusive.  Spans of
    different rules may overlap.  A null or empty text has none.  An existing
    column ``secrets`` is replaced.  Rows may repeat or lack an id: the index
    only proposes where to look.
    """
    df = df.drop("secrets")
    doc, kinds = fresh_name(df, "doc"), fresh_name(df, "kinds")
    found = candidates(df, id_col, text_col, rules).select(F.col("doc").alias(doc), F.col("kinds").alias(kinds))
    joined = df.join(found, F.col(id_col).eqNullSafe(F.col(doc)), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of(order: int, rule: Rule) -> Column:
        proposed = F.array_contains(kinds, rule.kind) if mandatory_strings(rule.pattern) else F.lit(True)
        return F.when(proposed & text.rlike(rule.pattern), spans(text, rule, order)).otherwise(F.array().cast(SPANS))

    found = F.concat(*(of(order, rule) for order, rule in enumerate(rules)))
    return joined.withColumn("secrets", F.sort_array(found)).drop(doc, kinds)


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every secret replaced; what overlaps is masked once."""
    def hide(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.concat(done["text"], F.when(span["start"] >= done["at"], F.concat(between, F.lit(mask))).otherwise(F.lit("")))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), new.alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide, rest)).otherwise(text)


def secret_spans_job(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds secrets, and how many of the base kinds."""
    found = find_secrets(read_corpus(spark, base, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, kinds), F.sha2(listed(base_spans), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` with the secrets in their texts masked, and ``n_chars`` to match.

    All rows and columns stay; a null or empty text holds no secret.
    """
    def hidden(rows: DataFrame) -> DataFrame:
        found = find_secrets(rows).withColumn("text", masked(F.col("text"), F.col("secrets")))
        if "n_chars" not in rows.columns:
            return found
        length = F.char_length("text").cast(rows.schema["n_chars"].dataType)
        return found.withColumn("n_chars", F.when(F.size("secrets") > 0, length).otherwise(F.col("n_chars")))

    return beside(docs, "secrets", hidden)
