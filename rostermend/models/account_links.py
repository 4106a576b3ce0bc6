"""Record linkage between new pupils and existing accounts, trained on help-desk review labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    levenshtein,
    lit,
    lower,
    regexp_substr,
    substring_index,
    trim,
)

from rostermend.functions.org_paths import top_level_unit
from rostermend.functions.text import empty_to_null
from rostermend.models import classifier
from rostermend.operators.joins import lookup, present
from rostermend.operators.rows import latest_per_key
from rostermend.plans.rules import ACCOUNT_FIELDS, TEXT_FIELDS

MAX_EDIT_DISTANCE = 2


def link_features(root_unit: str) -> dict[str, Column]:
    """Return the boolean features for a candidate pupil-account link.

    Name features distinguish siblings; org unit features distinguish people with the same name.
    """
    first, last, given, family = (
        empty_to_null(lower(trim(name)))
        for name in ("firstname", "lastname", "given_name", "family_name")
    )
    stems, numbers = (
        [
            regexp_substr(lower(substring_index(address_col, "@", 1)), lit(pattern))
            for address_col in ("email", "primary_email")
        ]
        for pattern in (r"\p{L}+", r"\d+")
    )
    paths = ("org", "org_unit_path")
    regions = [top_level_unit(path, root_unit) for path in paths]
    schools = [
        substring_index(path, "/", root_unit.rstrip("/").count("/") + 3)
        for path in paths
    ]
    years = [regexp_substr(path, lit(r"/Year \d+")) for path in paths]
    has_similar_names = _is_fuzzy_match(first, given) & _is_fuzzy_match(last, family)
    return {
        "same_first_name": first == given,
        "close_first_name": _is_fuzzy_match(first, given),
        "same_last_name": last == family,
        "close_last_name": _is_fuzzy_match(last, family),
        "swapped_names": _is_fuzzy_match(first, family) & _is_fuzzy_match(last, given),
        "close_address_letters": _is_fuzzy_match(*stems),
        "same_address_number": numbers[0] == numbers[1],
        "same_region": regions[0] == regions[1],
        "same_school": schools[0] == schools[1],
        "same_year": years[0] == years[1],
        "close_names_in_region": has_similar_names & (regions[0] == regions[1]),
        "account_suspended": col("is_suspended"),
        "name_unknown": concat(first, last, given, family).isNull(),
    }


def build_link_examples(
    reviews: DataFrame, roster: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Add the ``evidence`` feature array to each review, for training or inference."""
    enriched = reviews
    for source_df, address_col, fields in (
        (roster, "email", tuple(TEXT_FIELDS)),
        (accounts, "primary_email", ACCOUNT_FIELDS),
    ):
        reviewed = present(source_df.select(address_col, *fields), reviews, address_col)
        # Deduplicate by address, keeping the row that sorts last, which prefers non-null values.
        enriched = lookup(
            enriched, latest_per_key(reviewed, [address_col], fields), address_col
        )
    return enriched.select(
        *reviews.columns, classifier.evidence(link_features(root_unit))
    )


def learn_account_links(
    reviews: DataFrame,
    roster: DataFrame,
    accounts: DataFrame,
    root_unit: str,
    holdout_start: datetime,
    model_dir: str,
) -> DataFrame:
    """Train on labelled reviews raised before ``holdout_start`` and score those raised since."""
    labelled = reviews.withColumnRenamed("same_person", "label")
    examples = build_link_examples(labelled, roster, accounts, root_unit)
    is_holdout = col("raised_at") >= holdout_start
    scored = classifier.train_and_score(
        examples, list(link_features(root_unit)), is_holdout, model_dir
    )
    return scored.select("review_id", "score")


def score_account_links(
    reviews: DataFrame,
    roster: DataFrame,
    accounts: DataFrame,
    root_unit: str,
    model_dir: str,
) -> DataFrame:
    """Score labelled or unlabelled reviews with the model saved by ``learn_account_links``."""
    examples = build_link_examples(reviews, roster, accounts, root_unit)
    scored = classifier.score_with_stored_model(
        examples, list(link_features(root_unit)), model_dir
    )
    return scored.select("review_id", "score")


def _is_fuzzy_match(left: Column, right: Column) -> Column:
    return levenshtein(left, right, MAX_EDIT_DISTANCE) >= 0
