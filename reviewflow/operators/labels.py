"""Label schemes that map raw labels and second-stage star ratings to class indices."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from reviewflow.functions.numbers import RATINGS, integer_part
from reviewflow.operators.cascade import Scorer


@dataclass(frozen=True)
class LabelScheme:
    """Mappings from integer labels and second-stage star ratings to class indices.

    Values missing from a mapping become null. If a mapping is ``None``, values pass through.
    """

    classes: Mapping[int, int] | None = None
    star_classes: Mapping[int, int] | None = None

    def class_of(self, label: Column) -> Column:
        """Map the integer part of a raw label to its class index."""
        return _apply_mapping(integer_part(label.cast("string")), self.classes)

    def adapt(self, scorer: Scorer) -> Scorer:
        """Wrap ``scorer`` so that it predicts class indices instead of star ratings."""
        predicted_class = _apply_mapping(col("llm_prediction"), self.star_classes)

        def score(df: DataFrame) -> DataFrame:
            return scorer(df).withColumn("llm_prediction", predicted_class)

        return score


_STARS_TO_BINARY = {stars: int(stars >= 4) for stars in RATINGS}

STAR_LABELS = LabelScheme({stars: stars for stars in RATINGS})
BINARY_LABELS = LabelScheme(_STARS_TO_BINARY, _STARS_TO_BINARY)


def _apply_mapping(value: Column, mapping: Mapping[int, int] | None) -> Column:
    if mapping is None:
        return value
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[value]
