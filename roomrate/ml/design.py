"""Design matrices for the price models, fitted on training rows.

Both designs compile to ordinary, persistable MLlib stages: a SQLTransformer
whose statement carries the fitted medians, means and category codes as
literals, optional one-hot encoding, and a VectorAssembler. Output names are
kept so coefficients and importances can be reported per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate import config
from roomrate.ml.features import fit_linear_scaler, medians

FEATURES = "features"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    return repr(float(v))


def _str_lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numeric_feature_columns(df: DataFrame, indicators: list[str], with_indicators: bool
                            ) -> list[str]:
    """Numeric columns used as model inputs, in table order, without ids and prices."""
    skip = set(config.NON_FEATURE_COLUMNS) | set(config.CATEGORICAL_COLUMNS) | {"split"}
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    out = []
    for f in df.schema.fields:
        if f.name in skip or f.dataType.simpleString() not in numeric:
            continue
        if f.name in indicators and not with_indicators:
            continue
        out.append(f.name)
    return out


def category_levels(train: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted (binary order) distinct training values per column, null as 'Unknown'.

    Cleaning drops columns without any value; such a column counts as all null.
    """
    levels = {}
    for c in cols:
        if c not in train.columns:
            levels[c] = [config.UNKNOWN]
            continue
        rows = train.select(F.coalesce(F.col(c), F.lit(config.UNKNOWN)).alias("v")).distinct() \
            .orderBy("v").collect()
        levels[c] = [r["v"] for r in rows]
    return levels


@dataclass
class FittedDesign:
    model: PipelineModel
    feature_names: list[str]
    numeric: list[str]
    categorical: list[str]
    levels: dict

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def fit_linear_design(train: DataFrame, numeric: list[str],
                      categorical: list[str] = config.CATEGORICAL_COLUMNS) -> FittedDesign:
    """log1p + training-median fill + standardization; one-hot categories (unscaled).

    Every training category gets its own column; an unseen one is all zeros.
    """
    scaler = fit_linear_scaler(train, numeric)
    levels = category_levels(train, categorical)
    sel = [f"{_sql_expr(scaler, c)} AS {_q('__n_' + c)}" for c in numeric]
    sel += [f"{_category_expr(train, c)} AS {_q('__c_' + c)}" for c in categorical]
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(sel) + " FROM __THIS__")
    stages = [sql]
    names = list(numeric)
    onehot_out = []
    for c in categorical:
        idx = StringIndexerModel.from_labels(levels[c], inputCol="__c_" + c,
                                             outputCol="__i_" + c, handleInvalid="keep")
        stages.append(idx)
        onehot_out.append("__o_" + c)
        names += [f"{c}={v}" for v in levels[c]]
    if categorical:
        indexed = PipelineModel(stages).transform(train.limit(1))
        enc = OneHotEncoder(inputCols=["__i_" + c for c in categorical], outputCols=onehot_out,
                            dropLast=True, handleInvalid="error").fit(indexed)
        if [n - 1 for n in enc.categorySizes] != [len(levels[c]) for c in categorical]:
            raise ValueError("one-hot columns do not match the category names")
        stages.append(enc)
    stages.append(VectorAssembler(inputCols=["__n_" + c for c in numeric] + onehot_out,
                                  outputCol=FEATURES))
    return FittedDesign(PipelineModel(stages), names, list(numeric), list(categorical), levels)


def _category_expr(train: DataFrame, c: str) -> str:
    unknown = _str_lit(config.UNKNOWN)
    return f"coalesce({_q(c)}, {unknown})" if c in train.columns else unknown


def _sql_expr(scaler, c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    if c in scaler.logged:
        x = f"log1p({x})"
    med = scaler.medians[c]
    x = f"coalesce({x}, {_lit(med if med is not None else 0.0)})"
    mean = scaler.means[c] if scaler.means[c] is not None else 0.0
    return f"(({x} - {_lit(mean)}) / {_lit(scaler.scale(c))})"


def fit_tree_design(train: DataFrame, numeric: list[str],
                    categorical: list[str] = config.CATEGORICAL_COLUMNS) -> FittedDesign:
    """Training-median fill; categories as their sorted index, unseen as -1."""
    middle = medians(train, numeric)
    levels = category_levels(train, categorical)
    sel = [f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(middle[c] or 0.0)}) AS {_q('__n_' + c)}"
           for c in numeric]
    for c in categorical:
        pairs = ", ".join(f"{_str_lit(v)}, {i}.0D" for i, v in enumerate(levels[c]))
        m = f"map({pairs})" if pairs else "map()"
        key = _category_expr(train, c)
        sel.append(f"coalesce(try_element_at({m}, {key}), -1.0D) AS {_q('__n_' + c)}")
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(sel) + " FROM __THIS__")
    cols = list(numeric) + list(categorical)
    va = VectorAssembler(inputCols=["__n_" + c for c in cols], outputCol=FEATURES)
    return FittedDesign(PipelineModel([sql, va]), cols, list(numeric), list(categorical), levels)
