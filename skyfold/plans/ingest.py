"""From landed provider replies to typed raw observations.

One pass parses each reply body into VARIANT and derives, side by side, its outcome
(success, api_error, http_failure), its 39 typed observation columns, and the first
rule it breaks, if any. Classification, flattening and rejection are three projections
of that one pass, so the loaded and rejected sets always partition the input.

Replies landed twice (same ``response_id``, identical rows) count once. Duplicates are
dropped after typing, on the narrow typed rows, so the shuffle moves compact rows rather
than reply text.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold import schemas
from skyfold.functions import payload as P
from skyfold.sources import storage
from skyfold.sources.named import NamedTables

REPLY_KEYS = ["response_id", "load_id", "location_id", "http_status", "requested_at"]

# (raw column, section, member name, reader). Sections are location, current,
# current.astro and current.air_quality.
FIELD_RULES = [
    ("city", "location", "name", "text"),
    ("country", "location", "country", "text"),
    ("region", "location", "region", "text"),
    ("latitude", "location", "lat", "coordinate"),
    ("longitude", "location", "lon", "coordinate"),
    ("timezone_id", "location", "timezone_id", "text"),
    ("utc_offset", "location", "utc_offset", "text"),
    ("local_time", "location", "localtime", "local_clock"),
    ("localtime_epoch", "location", "localtime_epoch", "bigint"),
    ("observation_time", "current", "observation_time", "text"),
    ("temperature", "current", "temperature", "double"),
    ("weather_code", "current", "weather_code", "int"),
    ("weather_descriptions", "current", "weather_descriptions", "first_item"),
    ("weather_icon_url", "current", "weather_icons", "first_item"),
    ("is_day", "current", "is_day", "text"),
    ("wind_speed", "current", "wind_speed", "double"),
    ("wind_degree", "current", "wind_degree", "int"),
    ("wind_dir", "current", "wind_dir", "text"),
    ("pressure", "current", "pressure", "int"),
    ("precip", "current", "precip", "double"),
    ("humidity", "current", "humidity", "int"),
    ("cloudcover", "current", "cloudcover", "int"),
    ("feelslike", "current", "feelslike", "double"),
    ("uv_index", "current", "uv_index", "int"),
    ("visibility", "current", "visibility", "int"),
    ("sunrise", "astro", "sunrise", "text"),
    ("sunset", "astro", "sunset", "text"),
    ("moonrise", "astro", "moonrise", "text"),
    ("moonset", "astro", "moonset", "text"),
    ("moon_phase", "astro", "moon_phase", "text"),
    ("moon_illumination", "astro", "moon_illumination", "int"),
    ("co", "air", "co", "air"),
    ("no2", "air", "no2", "air"),
    ("o3", "air", "o3", "air"),
    ("so2", "air", "so2", "air"),
    ("pm2_5", "air", "pm2_5", "air"),
    ("pm10", "air", "pm10", "air"),
    ("us_epa_index", "air", "us-epa-index", "air_index"),
    ("gb_defra_index", "air", "gb-defra-index", "air_index"),
]

_SECTION_PATH = {
    "location": f"{P.ROOT}.location",
    "current": f"{P.ROOT}.current",
    "astro": f"{P.ROOT}.current.astro",
    "air": f"{P.ROOT}.current.air_quality",
}

# The typing rule of each reader, given the SQL for a member's JSON kind and text.
_READERS = {
    "text": P.text,
    "double": P.double,
    "int": P.integer,
    "bigint": lambda k, t: P.integer(k, t, "BIGINT"),
    "coordinate": P.coordinate,
    "local_clock": P.local_clock,
    "first_item": lambda k, t: P.first_item(k, t, "m.item_kind", "m.item_text"),
    "air": P.air_value,
    "air_index": lambda k, t: P.air_value(k, t, index=True),
}


def outcome_sql(doc_kind: str, success_kind: str, success_text: str, no_doc: str) -> str:
    """api_error, http_failure or success for one reply.

    api_error: the body is a JSON object whose top-level ``success`` is exactly ``false``,
    whatever the status. http_failure: no status, a status of 400 or more, or a body that is
    missing or not JSON. Anything else is a success at this stage.
    """
    return (
        f"CASE WHEN {doc_kind} = '{P.OBJECT}' AND {success_kind} = '{P.BOOLEAN}' AND {success_text} = 'false' "
        f"THEN '{schemas.API_ERROR}' "
        f"WHEN http_status IS NULL OR http_status >= 400 OR {no_doc} THEN '{schemas.HTTP_FAILURE}' "
        f"ELSE '{schemas.SUCCESS}' END"
    )


def _with_document(responses: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``body`` and its parsed document ``__doc``; lets members repeat in this session."""
    responses.sparkSession.conf.set(P.DUPLICATE_KEYS, "true")
    return responses.selectExpr(*columns, "body", f"{P.document('body')} AS __doc")


def parse_replies(responses: DataFrame) -> DataFrame:
    """One row per distinct ``response_id``: reply keys, outcome, reason and the 39 columns.

    ``outcome`` is the final one: 'loaded', 'api_error', 'http_failure' or
    'invalid_payload'; ``reason`` says which rule refused the reply (NULL when loaded).

    Each body is parsed once and each section is read once. Members that follow the same rule
    are typed as one list, so a rule is compiled once however many members use it. Duplicates are
    dropped last, so the shuffle carries compact typed rows rather than reply bodies.
    """
    success = P.member("__doc", f"{P.ROOT}.success")
    sections = {
        section: ", ".join(f"`{name}`: variant" for _, s, name, _ in FIELD_RULES if s == section)
        for section in _SECTION_PATH
    }
    described = _with_document(responses, *REPLY_KEYS).selectExpr(
        *REPLY_KEYS, f"NOT {P.is_whole('__doc')} AS __no_doc", f"{P.body_is_object('__doc', 'body')} AS __k_doc",
        f"{P.kind(success)} AS __k_success", f"{P.text_of(success)} AS __t_success",
        *[f"{P.member('__doc', path)} IS NULL AS __no_{s}" for s, path in _SECTION_PATH.items()],
        *[f"try_variant_get(__doc, '{_SECTION_PATH[s]}', 'struct<{names}>') AS __s_{s}" for s, names in sections.items()],
    )
    columns = {rule: [f for f in FIELD_RULES if f[3] == rule] for rule in _READERS}
    fields = {rule: read("m.kind", "m.text") for rule, read in _READERS.items()}
    classified = f"{outcome_sql('__k_doc', '__k_success', '__t_success', '__no_doc')} AS classified"
    kinds = ["__k_doc", *[f"__k_{s}" for s in _SECTION_PATH]]
    # Only an object can be read as a struct. Naming a section's exact type would walk all of it.
    section_kinds = [
        f"CASE WHEN __s_{s} IS NOT NULL THEN '{P.OBJECT}' WHEN __no_{s} THEN '{P.ABSENT}' ELSE 'XX' END AS __k_{s}"
        for s in _SECTION_PATH
    ]
    members = described.selectExpr(*REPLY_KEYS, classified, "__k_doc", *section_kinds, *[
        f"transform(array({', '.join(f'__s_{s}.`{name}`' for _, s, name, _ in found)}), "
        f"v -> {P.description('v', with_item=rule == 'first_item')}) AS __m_{rule}"
        for rule, found in columns.items()
    ])
    # Values first, checks second: a check reads the typed value instead of deriving it again.
    values = members.selectExpr("*", *[f"transform(__m_{r}, m -> {f.value}) AS __v_{r}" for r, f in fields.items()])
    checked = values.selectExpr(*REPLY_KEYS, "classified", *kinds, *[f"__v_{r}" for r in fields], *[
        f"transform(__m_{r}, (m, i) -> {f.bad.replace(P.VALUE, f'get(__v_{r}, i)')}) AS __b_{r}" for r, f in fields.items()
    ])
    place = {f[0]: f"{rule}, {i}" for rule, found in columns.items() for i, f in enumerate(found)}
    types = {column: schemas.RAW_TYPES[column].simpleString() for column in place}
    checks = [
        ("body is not a JSON object", f"__k_doc <> '{P.OBJECT}'"),
        ("location is missing or not an object", f"__k_location <> '{P.OBJECT}'"),
        ("current is missing or not an object", f"__k_current <> '{P.OBJECT}'"),
        ("astro is not an object", f"__k_astro NOT IN ('{P.ABSENT}', '{P.OBJECT}')"),
        ("air_quality is not an object", f"__k_air NOT IN ('{P.ABSENT}', '{P.OBJECT}')"),
        *[(f"{column} is not a valid {types[column]}", f"get(__b_{place[column]})") for column, *_ in FIELD_RULES],
    ]
    invalid = "CASE " + " ".join(f"WHEN {cond} THEN '{text}'" for text, cond in checks) + " END"
    typed = checked.selectExpr(
        *REPLY_KEYS, "classified", f"{invalid} AS __invalid",
        *[f"CAST(get(__v_{place[column]}) AS {types[column]}) AS {column}" for column in schemas.PAYLOAD_COLUMNS],
    )
    reason = (
        f"CASE WHEN classified = '{schemas.API_ERROR}' THEN 'provider reported an error' "
        f"WHEN classified = '{schemas.HTTP_FAILURE}' THEN 'no usable HTTP reply' ELSE __invalid END"
    )
    with_reason = typed.selectExpr(*REPLY_KEYS, "classified", f"{reason} AS reason", *schemas.PAYLOAD_COLUMNS)
    typed_rows = with_reason.selectExpr(
        *REPLY_KEYS,
        "classified",
        f"CASE WHEN classified <> '{schemas.SUCCESS}' THEN classified "
        f"WHEN reason IS NOT NULL THEN '{schemas.INVALID_PAYLOAD}' ELSE '{schemas.LOADED}' END AS outcome",
        "reason",
        *schemas.PAYLOAD_COLUMNS,
    )
    # Copies are identical, so any one survives. Dropping them last also keeps filters on
    # ``outcome`` above the aggregate, where they read the column instead of re-deriving it.
    return typed_rows.dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Each distinct reply with its outcome: success, api_error or http_failure."""
    kept = ["response_id", "load_id", "location_id", "http_status", *["body"] * with_body]
    doc = _with_document(responses, "response_id", "load_id", "location_id", "http_status")
    described = doc.selectExpr(
        *kept,
        f"NOT {P.is_whole('__doc')} AS __no_doc",
        f"{P.body_is_object('__doc', 'body')} AS __k_doc",
        f"{P.kind(P.member('__doc', P.ROOT + '.success'))} AS __k_success",
        f"{P.text_of(P.member('__doc', P.ROOT + '.success'))} AS __t_success",
    )
    out = described.selectExpr(
        *kept,
        f"{outcome_sql('__k_doc', '__k_success', '__t_success', '__no_doc')} AS outcome",
    )
    return out.dropDuplicates(["response_id"])


def flatten_observations(parsed: DataFrame) -> DataFrame:
    """The 39 typed columns of every reply that loads, keyed by ``response_id``."""
    return parsed.where(F.col("outcome") == schemas.LOADED).select(
        "response_id", *schemas.PAYLOAD_COLUMNS
    )


def reject_responses(parsed: DataFrame) -> DataFrame:
    """Every reply that yields no observation, with its outcome and the first failing rule."""
    return parsed.where(F.col("outcome") != schemas.LOADED).select(
        "response_id", "load_id", "location_id", "outcome", "reason"
    )


#: What a failed reply's body can be replaced with.
STAND_IN = '{"location":{"name":"New York"},"current":{}}'


def apply_fallback(responses: DataFrame, fallback: str | None = None) -> DataFrame:
    """Replace each failed reply's body with a stand-in document, flagging it.

    Off by default: without ``fallback`` no body changes and ``is_fallback`` is false.
    """
    classified = classify_responses(responses, with_body=True)
    failed = F.col("outcome").isin(schemas.API_ERROR, schemas.HTTP_FAILURE)
    if fallback is None:
        return classified.select("response_id", F.lit(False).alias("is_fallback"), "body")
    return classified.select(
        "response_id",
        failed.alias("is_fallback"),
        F.when(failed, F.lit(fallback)).otherwise(F.col("body")).alias("body"),
    )


def profile_payload_keys(responses: DataFrame, probes: tuple[str, ...] = ("forecast",)) -> DataFrame:
    """How many distinct replies carry each top-level key, with 0 for absent probe keys."""
    distinct = responses.select("response_id", "body").dropDuplicates(["response_id"])
    doc = _with_document(distinct, "response_id")
    objects = doc.where(F.expr(f"{P.body_is_object('__doc', 'body')} = '{P.OBJECT}'"))
    keys = objects.select(
        F.explode(F.map_keys(F.variant_get(F.col("__doc"), P.ROOT, "map<string,variant>"))).alias("key"),
    )
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_payloads"))
    spark = responses.sparkSession
    probe_df = spark.createDataFrame([(p,) for p in probes], "key string")
    return (
        counts.join(probe_df, "key", "full_outer")
        .select("key", F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"))
    )


# ------------------------------------------------------------ loading into raw

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)


MARKS_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])


class RawStore:
    """The raw table with its rejects and its ledger of replies already processed.

    All three are load-partitioned tables below one root folder. A load writes its ledger entry
    last; until that entry is complete, readers of the three tables do not see the load, so a
    load that died leaves nothing behind that counts. ``history`` is an optional
    read-only raw table that precedes the store's own loads (for example observations loaded
    by an earlier system); it is read, never written.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_dir = f"{self.root}/raw_weather"
        self.rejects_dir = f"{self.root}/rejects"
        self.ledger_dir = f"{self.root}/ledger"
        self.marks_dir = f"{self.root}/id_marks"
        self.marts = NamedTables(spark, f"{self.root}/marts")
        self.history = history.select(*schemas.RAW_COLUMNS) if history is not None else None

    def ensure(self) -> "RawStore":
        """Create the three tables if they do not exist yet."""
        storage.ensure_table(self.spark, self.raw_dir, schemas.RAW_SCHEMA)
        storage.ensure_table(self.spark, self.rejects_dir, REJECTS_SCHEMA)
        storage.ensure_table(self.spark, self.ledger_dir, LEDGER_SCHEMA)
        storage.ensure_table(self.spark, self.marks_dir, MARKS_SCHEMA)
        return self

    def _complete(self, table_dir: str, schema: T.StructType) -> DataFrame:
        """Rows of the loads whose ledger entry is complete."""
        done = storage.complete_loads(self.spark, self.ledger_dir)
        unfinished = sorted(storage.all_loads(self.spark, table_dir) - done)
        rows = storage.read_loads(self.spark, table_dir, schema, keep_load=True)
        return rows.where(~F.col("load").isin(unfinished)).drop("load") if unfinished else rows.drop("load")

    def loaded(self) -> DataFrame:
        """Rows appended by this store's loads."""
        return self._complete(self.raw_dir, schemas.RAW_SCHEMA)

    def raw(self) -> DataFrame:
        """The whole raw table: history, then every load."""
        own = self.loaded()
        return own if self.history is None else self.history.unionByName(own)

    def rejects(self) -> DataFrame:
        return self._complete(self.rejects_dir, REJECTS_SCHEMA)

    def ledger(self) -> DataFrame:
        return self._complete(self.ledger_dir, LEDGER_SCHEMA)

    def high_water_mark(self) -> int:
        """Greatest id used or reserved by raw.

        Every load records the greatest id it will use in a small marks table before it
        writes rows, and the history's greatest id is recorded once, so this reads a few
        rows instead of scanning every id in raw.
        """
        if self.history is not None and not storage.exists(self.spark, storage.load_folder(self.marks_dir, "history")):
            top = self.history.agg(F.max("id")).first()[0]
            self.reserve("history", top if top is not None else 0)
        row = storage.read_loads(self.spark, self.marks_dir, MARKS_SCHEMA).agg(F.max("max_id")).first()
        return int(row[0]) if row[0] is not None else 0

    def reserve(self, key: str, max_id: int) -> None:
        """Record that load ``key`` uses ids up to ``max_id``."""
        storage.write_load(self.spark.createDataFrame([(int(max_id),)], MARKS_SCHEMA), self.marks_dir, key)


def ingest_responses(
    store: RawStore,
    responses: DataFrame,
    load_time: dt.datetime,
) -> tuple[str | None, DataFrame]:
    """Load new replies into raw: new ids, ``inserted_at = load_time``; rejects set aside.

    Replies already in the ledger are skipped, so loading the same replies again appends
    nothing; only the ledger's entries between the smallest and greatest ``response_id`` at hand
    are read. Every attempt writes folders of its own, and its rows count once its ledger entry
    is complete, so a load that died half-way can be repeated with the same or more replies.
    Ids are the raw high-water mark plus the reply's offset from the smallest new
    ``response_id``: distinct, above every existing id, and the same on every task retry. The new
    replies are written once to a staging folder in the store, so the three writes read one
    stable copy rather than parsing the replies three times; the folder is removed afterwards.

    Returns the load key (None when nothing was new) and the appended rows, with their
    ``response_id``.
    """
    spark = store.spark
    store.ensure()
    reach = responses.agg(F.min("response_id"), F.max("response_id")).first()
    seen = store.ledger().where(F.col("response_id").between(reach[0], reach[1])).select("response_id")
    staging = f"{store.root}/_staging/{uuid.uuid4().hex}"
    new = storage.materialize(parse_replies(responses).join(seen, "response_id", "left_anti"), staging)
    first, last = new.agg(F.min("response_id"), F.max("response_id")).first()
    appended_schema = T.StructType(
        [T.StructField("response_id", T.LongType())] + list(schemas.RAW_SCHEMA.fields)
    )
    if first is None:
        storage.remove_own_folder(spark, staging)
        return None, spark.createDataFrame([], appended_schema)
    key = f"{first}-{last}-{uuid.uuid4().hex[:12]}"
    base = store.high_water_mark()
    store.reserve(key, base + (last - first) + 1)
    # Built from text so the wall clock does not move with the driver's or session's zone.
    ts = F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    loaded = F.col("outcome") == schemas.LOADED
    new_id = F.col("response_id") - F.lit(first) + F.lit(base + 1)
    with_ids = new.withColumn("id", F.when(loaded, new_id).cast("bigint")).withColumn("inserted_at", ts)
    storage.write_load(with_ids.where(loaded).select(*schemas.RAW_COLUMNS), store.raw_dir, key)
    storage.write_load(with_ids.where(~loaded).select(*REJECTS_SCHEMA.fieldNames()), store.rejects_dir, key)
    storage.write_load(with_ids.select(*LEDGER_SCHEMA.fieldNames()), store.ledger_dir, key)
    storage.remove_own_folder(spark, staging)
    written = spark.read.schema(schemas.RAW_SCHEMA).parquet(storage.load_folder(store.raw_dir, key))
    response_id = (F.col("id") - F.lit(base + 1) + F.lit(first)).cast("bigint")
    return key, written.select(response_id.alias("response_id"), *schemas.RAW_COLUMNS)
