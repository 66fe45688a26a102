"""Parse hand-edited JSON requests for derived features: ``{"accuracy": [names], "recall": [names]}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.features import CANDIDATE_FEATURES
from holdfast.schema import OBJECTIVES

_ENVELOPE_SCHEMA = (
    "request struct<accuracy: variant, recall: variant>, seal string, fault string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _is_optional_string_array(value: str) -> str:
    """Return a SQL predicate that checks whether a JSON value is absent, null or an array of strings."""
    all_strings = f"forall(try_cast({value} AS array<variant>), item -> schema_of_variant(item) <=> 'STRING')"
    return f"({value} IS NULL OR is_variant_null({value}) OR coalesce({all_strings}, false))"


def parse_feature_requests(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Parse each request into a ``status``, the supported ``features`` from both lists and any ``unknown_names``."""
    # The JSON parser ignores text after the first value. Wrap the document in an envelope ending with its checksum,
    # so that trailing text causes either a parse error or a checksum mismatch.
    checksum = F.md5(json_col)
    envelope = F.concat(
        F.lit('{"request": '), json_col, F.lit(', "seal": "'), checksum, F.lit('"}')
    )
    parsed_df = df.select(
        key_col,
        checksum.alias("seal"),
        F.size(F.json_object_keys(envelope)).alias("n_keys"),
        F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS).alias("parsed"),
    )
    fields = [f"parsed.request.{objective}" for objective in OBJECTIVES]
    is_well_formed = "parsed.fault IS NULL AND parsed.seal <=> seal AND n_keys <=> 2 AND parsed.request IS NOT NULL"
    arrays = ", ".join(
        f"coalesce(try_cast({field} AS array<string>), array())" for field in fields
    )
    is_valid = " AND ".join([is_well_formed, *map(_is_optional_string_array, fields)])
    names_df = parsed_df.selectExpr(
        key_col,
        "seal",
        f"IF({is_valid}, sort_array(array_union({arrays})), NULL) AS names",
    )

    supported = F.lit(list(CANDIDATE_FEATURES))
    names = F.expr("coalesce(names, array())")
    unknown = F.array_except(names, supported)
    status = (
        F.when(F.isnull("seal"), "absent")
        .when(F.isnull("names"), "malformed")
        .when(F.size(unknown) > 0, "unsupported")
        .otherwise("ok")
    )
    features = F.array_intersect(names, supported)
    return names_df.select(
        key_col,
        status.alias("status"),
        features.alias("features"),
        unknown.alias("unknown_names"),
    )
