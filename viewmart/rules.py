"""Business rules: the app-to-category mapping and the engagement tier and activity group thresholds."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Category:
    """A content category: its label, the column that holds its viewing time, and its apps."""

    label: str
    measure: str
    apps: tuple[str, ...]


# The default taxonomy. Its order determines measure column order, tie-breaking and name order in Customer_Taste.
# Entertainment maps to TVDuration and television maps to RelaxDuration; published reports depend on that naming.
CATEGORIES = (
    Category("Giải trí", "TVDuration", ("KPLUS", "RELAX")),
    Category("Phim ảnh", "MovieDuration", ("FIMS",)),
    Category("Trẻ em", "ChildDuration", ("CHILD",)),
    Category("Thể thao", "SportDuration", ("SPORT",)),
    Category("Truyền hình", "RelaxDuration", ("CHANNEL", "VOD")),
)
OTHER_LABEL = "Khác"

# The engagement tiers, from least to most viewing time.
LOW_TIER = "Low_Engagement"
NORMAL_TIER = "Normal_Engagement"
HIGH_TIER = "High_Engagement"

# The activity groups, from fewest to most active days: light, average, heavy and very heavy users.
GROUP_LABELS = (
    "Group1:Nhóm người dùng ít sử dụng",
    "Group2:Nhóm người dùng trung bình",
    "Group3:Nhóm người dùng nhiều sử dụng",
    "Group4:Nhóm người dùng rất nhiều sử dụng",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for deriving profiles from viewing time.

    A total below ``low_below`` is low engagement and one above ``high_above`` is high; the normal tier includes
    both bounds. ``group_cuts`` are percentages of active days, each the inclusive lower bound of the next group.

    Quoted and fractional durations in JSON logs are treated as null unless ``widen_durations`` is set, which parses
    them as numbers and widens the measures to doubles.
    """

    categories: tuple[Category, ...] = CATEGORIES
    other_label: str = OTHER_LABEL
    low_below: int = 10_000
    high_above: int = 50_000
    group_cuts: tuple[float, ...] = (10, 30, 60)
    group_labels: tuple[str, ...] = GROUP_LABELS
    widen_durations: bool = False

    def __post_init__(self) -> None:
        if len(self.categories) < 2:
            raise ValueError("a taxonomy needs at least two categories")
        for kind, names in (
            ("app", self.apps),
            ("measure", self.measures),
            ("label", self.all_labels),
        ):
            if len(set(names)) != len(names):
                raise ValueError(f"each {kind} may occur only once in a taxonomy")
        if self.low_below > self.high_above:
            raise ValueError("the low engagement threshold lies above the high one")
        if list(self.group_cuts) != sorted(set(self.group_cuts)):
            raise ValueError("group cuts must rise")
        if len(self.group_labels) != len(self.group_cuts) + 1:
            raise ValueError("there must be one more group label than there are cuts")

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object keyed by this class's field names; missing fields use their defaults."""
        fields = json.loads(text)
        if "categories" in fields:
            fields["categories"] = [
                Category(c["label"], c["measure"], tuple(c["apps"]))
                for c in fields["categories"]
            ]
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    @property
    def measures(self) -> list[str]:
        return [category.measure for category in self.categories]

    @property
    def measure_type(self) -> str:
        return "double" if self.widen_durations else "bigint"

    @property
    def measure_schema(self) -> str:
        """The DDL schema fragment for the measure columns."""
        return ", ".join(
            f"`{measure}` {self.measure_type}" for measure in self.measures
        )

    @property
    def labels(self) -> list[str]:
        return [category.label for category in self.categories]

    @property
    def all_labels(self) -> list[str]:
        return [*self.labels, self.other_label]

    @property
    def apps(self) -> list[str]:
        return [app for category in self.categories for app in category.apps]


DEFAULT_RULES = Rules()
