"""Column mapping and class definitions for a labelled corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from textgate.errors import InputError
from textgate.functions.text import has_content

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Columns in the published dataset that no job uses.
TRANSLATION_COLUMNS = ("patient_text_ckb", "patient_text_fa")


@dataclass(frozen=True)
class CorpusSpec:
    """Column names and classes of a corpus. The defaults describe the complaints corpus.

    Attributes:
        position: Unique, non-null integer column that identifies a row and gives the file order.
        record_id: The publisher's id column. It is reported but never relied on as a key.
        text: Text column, the only model input.
        label: Target column.
        subgroup: Column to group audits by; never used as a feature.
        split: Column with an existing train, validation or test assignment.
        classes: Accepted labels, from least to most urgent.
        product_classes: Product-facing name for each label, in the same order.
    """

    position: str = "row_pos"
    record_id: str = "id"
    text: str = "patient_text_en"
    label: str = "urgency"
    subgroup: str = "age_group"
    split: str = "prior_split"
    classes: tuple[str, ...] = ("low", "medium", "high")
    product_classes: tuple[str, ...] = ("normal", "atencao", "urgente")

    @property
    def class_mapping(self) -> dict[str, str]:
        """Mapping from label to product class. Raises `InputError` unless it is one-to-one."""
        mapping = dict(zip(self.classes, self.product_classes))
        distinct_names = {name for name in mapping.values() if name}
        if not len(self.classes) == len(self.product_classes) == len(distinct_names):
            raise InputError(
                f"The product classes must map one to one to {list(self.classes)}"
            )
        return mapping

    @property
    def top_class(self) -> str:
        """The most urgent class, whose recall matters most."""
        return self.classes[-1]

    def has_class(self) -> Column:
        """Return whether the label exactly matches one of the classes; never null."""
        return coalesce(col(self.label).isin(*self.classes), lit(False))

    def is_valid(self) -> Column:
        """Return whether the row has the known class and text needed for training; never null."""
        return self.has_class() & has_content(self.text)

    def is_valid_in(self, split: str) -> Column:
        """Return whether the row is valid and belongs to the given split; never null."""
        return col(self.split).eqNullSafe(split) & self.is_valid()


COMPLAINTS = CorpusSpec()
