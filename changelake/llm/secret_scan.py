"""Credentials in texts, judged by how many owners hold the same value.

A key that turns up in the repositories of many owners is an example everybody
copied; one that a single owner holds and that looks random may still open a door.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored

#: Kinds that are always reported: expression, group that holds the value, least length of the value.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds that are reported where one owner's value looks live: service keys, signed web tokens, private keys.
ADDED_KINDS = {
    "service": (r"\b(?:gh[opsur]_|sk_live_|xox[abp]-)[A-Za-z0-9-]{20,}", 0, 20),
    "signed": (r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 30),
    "private": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END", 0, 60),
}
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|1234567|abcdef"
MASK = "[SECRET]"
_SPAN = "array<struct<start:bigint,rank:int,finish:bigint,kind:string,value:string,random:boolean>>"


def _spans(text: Column, kind: str, rank: int, expression: str, group: int, least: int) -> Column:
    """All matches of one kind, with code-point offsets and a digest of the value.

    The pieces between matches and the matches alternate, so running lengths give
    each match's place.
    """
    matches = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    steps = F.arrays_zip(F.split(text, expression, -1).alias("gap"), matches.alias("match"))
    start = lambda state, step: state["at"] + F.length(step["gap"])

    def add(state: Column, step: Column) -> Column:
        value = F.regexp_extract(step["match"], expression, group)
        random = (F.size(F.array_distinct(F.split(value, ""))) >= 8) & value.rlike("[0-9]") & ~value.rlike(PLACEHOLDER)
        found = F.struct(
            start(state, step).cast("bigint").alias("start"), F.lit(rank).alias("rank"), (start(state, step) + F.length(step["match"])).cast("bigint").alias("finish"),
            F.lit(kind).alias("kind"), F.sha2(value, 256).alias("value"), random.alias("random"),
        )
        found = F.when(F.length(value) >= least, F.array(found)).otherwise(F.array().cast(_SPAN))
        return F.struct((start(state, step) + F.length(step["match"])).cast("bigint").alias("at"), F.concat(state["spans"], found).alias("spans"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()), first, add, lambda state: state["spans"])
    return F.when(text.rlike(expression), found).otherwise(F.array().cast(_SPAN))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda found: found == kind


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["finish"].cast("string"))))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source", repository_column: str | None = None, example_owners: int = 5) -> DataFrame:
    """Find credentials in whole texts and tell live ones from copied examples.

    One row per input row: the id, ``n_assign``, ``n_access``, ``n_hex`` (base spans),
    ``base_sha256`` (digest of the listed base spans), ``spans`` (all spans as
    ``kind:start:end``, code points, end exclusive), ``live_spans`` (array of start and
    finish of values that look random and that fewer than ``example_owners`` owners
    hold) and ``n_copied`` (spans whose value that many owners hold).  Without a
    repository column an owner counts as one repository; a value in ten times that
    many repositories is an example too.  A null owner counts as one owner, null text
    as empty.  ``text_key`` is a hash of the text, which tells rows apart that have no id
    or share one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kinds = {**BASE_KINDS, **ADDED_KINDS}
    spans = F.concat(*(_spans(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(kinds.items())))
    repository = F.col(repository_column) if repository_column else F.col(owner_column)
    found = stored(docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key")).alias("key"), F.col(owner_column).cast("string").alias("owner"), repository.cast("string").alias("repository"), F.array_sort(spans).alias("found")), "secrets")

    candidates = found.where(F.size("found") > 0).select("key", "owner", "repository", F.inline("found"))
    holders = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("places"))
    holders = holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("places").alias("repositories"))
    copied = (F.col("owners") >= example_owners) | (F.col("repositories") >= 10 * example_owners)
    judged = candidates.join(holders, "value").select("key", F.struct("start", "rank", "finish", "kind", copied.alias("copied"), (F.col("random") & ~copied).alias("live")).alias("span"))
    by_row = judged.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("judged"))

    base = F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))
    judged_spans = F.coalesce("judged", F.array().cast("array<struct<start:bigint,rank:int,finish:bigint,kind:string,copied:boolean,live:boolean>>"))
    result = found.join(by_row, "key", "left")
    return result.select(
        F.col("key.id").alias(id_column),
        *(F.size(F.filter(F.col("found.kind"), _is(kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.filter(judged_spans, lambda s: (s["rank"] < len(BASE_KINDS)) | s["live"])).alias("spans"),
        F.transform(F.filter(judged_spans, lambda s: s["live"]), lambda s: F.struct(s["start"], s["finish"])).alias("live_spans"),
        F.size(F.filter(judged_spans, lambda s: s["copied"])).alias("n_copied"),
        F.col("key.text_key").alias("text_key"),
    )


def _masked(text: Column, spans: Column) -> Column:
    def cut(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        piece = F.substring(text, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.struct(F.when(ahead, F.concat(state["out"], piece, F.lit(MASK))).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["finish"]).alias("at"))

    first = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    return F.aggregate(spans, first, cut, lambda state: F.concat(state["out"], F.substring(text, state["at"].cast("int") + 1, F.length(text))))


def mask_secrets(docs: DataFrame, scanned: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace the live credentials that ``scan_secrets`` found by a mask; other rows stay as they are."""
    key = lambda text_key: F.struct(F.col(id_column).alias("id"), text_key.alias("text_key")).alias("__key")
    hits = scanned.where(F.size("live_spans") > 0).select(key(F.col("text_key")), F.col("live_spans").alias("__live")).dropDuplicates(["__key"])
    joined = docs.withColumn("__key", key(F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))).join(hits, "__key", "left")
    text = F.when(F.col("__live").isNull(), F.col(text_column)).otherwise(_masked(F.col(text_column), F.col("__live")))
    return joined.withColumn(text_column, text).select(docs.columns)
