"""Preprocessing learned from training rows and replayed on any rows.

`FeatureFilter` learns which columns to drop; `Preprocessor` learns median
imputation, missing indicators, robust scaling and one-hot (or weight of
evidence) encoding. Fitting takes a fixed number of aggregate passes whatever
the width of the table, and only per-column statistics reach the driver. The
fitted models are plain data, saved as JSON, and apply as one `select`.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.operators.quantiles import exact_quantiles

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Name suffixes of building summaries that the filter always drops.
DROP_SUFFIXES = ("_AVG", "_MODE")
# Level given to missing categorical values.
MISSING_LEVEL = "missing"
INDICATOR_PREFIX = "missingindicator_"
# Characters replaced by '_' in generated feature names.
NAME_UNSAFE = re.compile(r'[\[\]{},:" ]')


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def clean_name(name: str) -> str:
    return NAME_UNSAFE.sub("_", name)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_categorical_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.BooleanType))


# --- column filter ------------------------------------------------------------------------


@dataclass
class FeatureFilterModel:
    drops: list[tuple[str, str]]

    @property
    def dropped(self) -> list[str]:
        return [c for c, _ in self.drops]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the learned columns; names the frame lacks are ignored."""
        return df.drop(*[c for c in self.dropped if c in df.columns])

    def kept(self, df: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
        gone = set(self.dropped) | set(exclude)
        return [c for c in df.columns if c not in gone]


def fit_feature_filter(df: DataFrame, exclude=(KEY, LABEL)) -> FeatureFilterModel:
    """Drop building summaries by suffix, and columns with at most one distinct non-null value."""
    candidates = [c for c in df.columns if c not in exclude]
    suffix = [c for c in candidates if c.endswith(DROP_SUFFIXES)]
    others = [c for c in candidates if c not in suffix]
    drops = [(c, "suffix") for c in suffix]
    if others:
        types = dict((f.name, f.dataType) for f in df.schema.fields)

        def comparable(c: str) -> Column:
            return _c(c).cast("int") if isinstance(types[c], T.BooleanType) else _c(c)

        row = df.agg(
            *[F.min(comparable(c)).alias(f"lo{i}") for i, c in enumerate(others)],
            *[F.max(comparable(c)).alias(f"hi{i}") for i, c in enumerate(others)],
        ).first()
        for i, c in enumerate(others):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            if lo is None or lo == hi:
                drops.append((c, "constant"))
    order = {c: i for i, c in enumerate(candidates)}
    return FeatureFilterModel(sorted(drops, key=lambda d: order[d[0]]))


def feature_types(df: DataFrame, columns: list[str]) -> tuple[list[str], list[str]]:
    """Split columns into numeric and categorical (string or boolean), keeping table order."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    numeric = [c for c in columns if is_numeric_type(types[c])]
    categorical = [c for c in columns if is_categorical_type(types[c])]
    return numeric, categorical


# --- fitted preprocessing -----------------------------------------------------------------


@dataclass
class DesignColumn:
    """One model input: its generated name, source column, and how to compute it."""

    name: str
    source: str
    kind: str  # numeric | numeric_indicator | onehot | onehot_indicator | woe | woe_indicator
    level: str | None = None
    centre: float = 0.0
    scale: float = 1.0
    fill: float | None = None


@dataclass
class PreprocessorModel:
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]
    null_counts: dict[str, int]
    scaler: dict[str, tuple[float, float, float, float]]  # name -> (q1, centre, q3, scale)
    levels: dict[str, list[tuple[str, int]]]  # categorical or indicator -> [(level, rows)]
    woe: dict[str, dict[str, tuple[int, int, float]]] | None  # column -> level -> (pos, neg, woe)
    use_woe: bool
    columns: list[DesignColumn] = field(default_factory=list)

    # ---- persistence
    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> PreprocessorModel:
        d = json.loads(text)
        d["columns"] = [DesignColumn(**c) for c in d["columns"]]
        d["scaler"] = {k: tuple(v) for k, v in d["scaler"].items()}
        d["levels"] = {k: [tuple(x) for x in v] for k, v in d["levels"].items()}
        if d["woe"] is not None:
            d["woe"] = {k: {lv: tuple(x) for lv, x in v.items()} for k, v in d["woe"].items()}
        return PreprocessorModel(**d)

    @property
    def feature_names(self) -> list[str]:
        return [c.name for c in self.columns]

    # ---- application
    def _expr(self, dc: DesignColumn) -> Column:
        src = _c(dc.source)
        if dc.kind == "numeric":
            filled = F.coalesce(src.cast("double"), F.lit(dc.fill).cast("double"))
            return (filled - F.lit(dc.centre)) / F.lit(dc.scale)
        if dc.kind == "numeric_indicator":
            return (src.isNull().cast("double") - F.lit(dc.centre)) / F.lit(dc.scale)
        if dc.kind == "onehot":
            level = F.coalesce(src.cast("string"), F.lit(MISSING_LEVEL))
            return (level == F.lit(dc.level)).cast("double")
        if dc.kind == "onehot_indicator":
            flag = F.when(src.isNull(), F.lit("True")).otherwise(F.lit("False"))
            return (flag == F.lit(dc.level)).cast("double")
        if dc.kind in ("woe", "woe_indicator"):
            table = self.woe[dc.source if dc.kind == "woe" else INDICATOR_PREFIX + dc.source]
            if dc.kind == "woe":
                level = F.coalesce(src.cast("string"), F.lit(MISSING_LEVEL))
            else:
                level = F.when(src.isNull(), F.lit("True")).otherwise(F.lit("False"))
            mapping = F.create_map(*[x for lv, (_, _, w) in sorted(table.items()) for x in (F.lit(lv), F.lit(w))]) if table else None
            return F.coalesce(mapping[level] if mapping is not None else F.lit(None), F.lit(0.0)).cast("double")
        raise ValueError(dc.kind)

    def design_columns(self) -> list[Column]:
        return [self._expr(dc).alias(dc.name) for dc in self.columns]

    def transform(self, df: DataFrame, keep: tuple[str, ...] = (KEY, LABEL)) -> DataFrame:
        """Key and label columns (when present) followed by every design column, as doubles."""
        missing = [c for c in self.numeric + self.categorical if c not in df.columns]
        if missing:
            raise ValueError(f"columns missing from the input: {missing[:5]}")
        kept = [F.col(c) for c in keep if c in df.columns]
        return df.select(*kept, *self.design_columns())


def _indicator_quartiles(n: int, k: int) -> tuple[float, float, float]:
    """Interpolated quartiles of a 0/1 column with k ones among n values."""

    def q(p):
        pos = p * (n - 1)
        zeros = n - k
        lo_idx, hi_idx = math.floor(pos), min(math.floor(pos) + 1, n - 1)
        lo = 0.0 if lo_idx < zeros else 1.0
        hi = 0.0 if hi_idx < zeros else 1.0
        return lo + (pos - lo_idx) * (hi - lo)

    return q(0.25), q(0.5), q(0.75)


def woe_value(pos: int, neg: int, total_pos: int, total_neg: int) -> float:
    """Smoothed weight of evidence of a level; a level seen in exactly one row gets 0."""
    if pos + neg == 1:
        return 0.0
    return math.log(((pos + 1) / (total_pos + 2)) / ((neg + 1) / (total_neg + 2)))


def fit_preprocessor(
    df: DataFrame,
    numeric: list[str],
    categorical: list[str],
    label: str = LABEL,
    use_woe: bool = False,
) -> PreprocessorModel:
    """Learn imputation, indicators, scaling and encoding from the given (training) rows.

    Passes: null counts and row count; medians; level counts with label sums;
    quartiles of the imputed values. Persist the input first.
    """
    first = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *([F.sum(F.col(label)).alias("__pos")] if use_woe else []),
    ).first()
    n = first["__n"]
    present: dict[str, int] = {}
    med = exact_quantiles(df, numeric, [0.5], counts=present)
    medians = {c: med[(c, 0.5)] for c in numeric}
    null_counts = {c: n - present.get(c, 0) for c in numeric}

    imputed = df.select(
        *[F.coalesce(_c(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) for c in numeric]
    )
    quart = exact_quantiles(imputed, numeric, [0.25, 0.5, 0.75])
    scaler: dict[str, tuple[float, float, float, float]] = {}
    for c in numeric:
        q1, q2, q3 = quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)]
        if q1 is None:
            q1 = q2 = q3 = 0.0
        iqr = q3 - q1
        scaler[c] = (q1, q2, q3, iqr if iqr != 0 else 1.0)
    for c in numeric:
        if null_counts[c] > 0:
            q1, q2, q3 = _indicator_quartiles(n, null_counts[c])
            iqr = q3 - q1
            scaler[INDICATOR_PREFIX + c] = (q1, q2, q3, iqr if iqr != 0 else 1.0)

    levels: dict[str, list[tuple[str, int]]] = {}
    woe = None
    if categorical:
        entries = []
        for c in categorical:
            entries.append(F.struct(F.lit(c).alias("column"), F.coalesce(_c(c).cast("string"), F.lit(MISSING_LEVEL)).alias("level")))
            entries.append(
                F.struct(
                    F.lit(INDICATOR_PREFIX + c).alias("column"),
                    F.when(_c(c).isNull(), F.lit("True")).otherwise(F.lit("False")).alias("level"),
                )
            )
        long = df.select(F.explode(F.array(*entries)).alias("e"), F.col(label).alias("__y") if label in df.columns else F.lit(0).alias("__y"))
        counts = (
            long.groupBy("e.column", "e.level")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("__y"), F.lit(0)).alias("pos"))
            .collect()
        )
        stats: dict[str, dict[str, tuple[int, int]]] = {}
        for r in counts:
            stats.setdefault(r["column"], {})[r["level"]] = (int(r["rows"]), int(r["pos"]))
        for c in categorical:
            levels[c] = sorted(((lv, v[0]) for lv, v in stats[c].items()), key=lambda x: x[0])
            ind = INDICATOR_PREFIX + c
            if "True" in stats[ind]:
                levels[ind] = sorted(((lv, v[0]) for lv, v in stats[ind].items()), key=lambda x: x[0])
        if use_woe:
            total_pos = int(first["__pos"] or 0)
            total_neg = n - total_pos
            woe = {}
            for col in levels:
                woe[col] = {
                    lv: (stats[col][lv][1], stats[col][lv][0] - stats[col][lv][1],
                         woe_value(stats[col][lv][1], stats[col][lv][0] - stats[col][lv][1], total_pos, total_neg))
                    for lv, _ in levels[col]
                }

    model = PreprocessorModel(numeric, categorical, medians, null_counts, scaler, levels, woe, use_woe)
    model.columns = _design_columns(model)
    return model


def _design_columns(m: PreprocessorModel) -> list[DesignColumn]:
    cols: list[DesignColumn] = []
    for c in m.numeric:
        q1, centre, q3, scale = m.scaler[c]
        cols.append(DesignColumn(clean_name(f"num__{c}"), c, "numeric", None, centre, scale, m.medians[c]))
    for c in m.numeric:
        ind = INDICATOR_PREFIX + c
        if ind in m.scaler:
            q1, centre, q3, scale = m.scaler[ind]
            cols.append(DesignColumn(clean_name(f"num__{ind}"), c, "numeric_indicator", None, centre, scale))
    for c in m.categorical:
        if m.use_woe:
            cols.append(DesignColumn(clean_name(f"cat__{c}"), c, "woe"))
        else:
            for lv, _ in m.levels[c]:
                cols.append(DesignColumn(clean_name(f"cat__{c}_{lv}"), c, "onehot", lv))
    for c in m.categorical:
        ind = INDICATOR_PREFIX + c
        if ind in m.levels:
            if m.use_woe:
                cols.append(DesignColumn(clean_name(f"cat__{ind}"), c, "woe_indicator"))
            else:
                for lv in ("False", "True"):
                    cols.append(DesignColumn(clean_name(f"cat__{ind}_{lv}"), c, "onehot_indicator", lv))
    taken: set[str] = set()
    for col in cols:  # levels may differ only in characters that cleaning replaces
        plain, n = col.name, 1
        while col.name in taken:
            n += 1
            col.name = f"{plain}_{n}"
        taken.add(col.name)
    return cols


def to_long(design: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Unpivot a wide design frame into (key, feature, value) rows.

    Columns are addressed by position, since names may differ only in case.
    """
    place = {c: f"c{i}" for i, c in enumerate(design.columns)}
    values = [F.struct(F.lit(f).alias("feature"), F.col(place[f]).alias("value")) for f in features]
    return design.toDF(*place.values()).select(F.col(place[key]).alias(key), F.explode(F.array(*values)).alias("e")).select(
        key, "e.feature", "e.value"
    )


class Preprocessor:
    """Estimator form of the preprocessing: `fit` learns the drop list and statistics, `transform` applies them.

    Calling `transform` before `fit` raises.
    """

    def __init__(self, use_woe: bool = False, key: str = KEY, label: str = LABEL):
        self.use_woe = use_woe
        self.key = key
        self.label = label
        self.feature_filter: FeatureFilterModel | None = None
        self.model: PreprocessorModel | None = None

    def fit(self, df: DataFrame) -> Preprocessor:
        self.feature_filter = fit_feature_filter(df, exclude=(self.key, self.label))
        numeric, categorical = feature_types(df, self.feature_filter.kept(df, exclude=(self.key, self.label)))
        self.model = fit_preprocessor(df, numeric, categorical, self.label, self.use_woe)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if self.model is None or self.feature_filter is None:
            raise RuntimeError("the preprocessor must be fitted before it can transform rows")
        return self.model.transform(self.feature_filter.transform(df), keep=(self.key, self.label))
