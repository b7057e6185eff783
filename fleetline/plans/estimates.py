"""Model-based estimates for missing register values, trained with Spark ML.

Training and scoring are distributed Spark ML stages (feature assembly, gradient-
boosted trees); nothing is collected to the driver but the fitted model. Each job
returns its estimates for the vehicles whose value is missing; ``evaluate_*`` report
held-out accuracy against a trivial baseline so a model that learns nothing shows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.sources.tables import read_table

# Vehicle kinds without an engine of their own; they never get engine-based estimates.
UNPOWERED_PREFIXES = ("PRZYCZEPA", "NACZEPA")

NUMERIC = ["pojemnosc_skokowa_silnika", "moc_netto_silnika", "masa_wlasna", "reg_year"]


def motor_vehicles(register: DataFrame) -> DataFrame:
    """Vehicles with an engine: not a trailer, and some engine size or power declared."""
    kind = F.coalesce(F.col("rodzaj_pojazdu"), F.lit(""))
    unpowered = kind.startswith(UNPOWERED_PREFIXES[0]) | kind.startswith(UNPOWERED_PREFIXES[1])
    engine = (F.col("pojemnosc_skokowa_silnika") > 0) | (F.col("moc_netto_silnika") > 0)
    return register.where(~unpowered & F.coalesce(engine, F.lit(False))).withColumn(
        "reg_year", F.year("data_pierwszej_rejestracji_w_kraju").cast("double")
    )


def _numeric_features(columns: list[str]) -> list:
    filled = [f"{c}_f" for c in columns]
    return [
        Imputer(inputCols=columns, outputCols=filled, strategy="median"),
    ], filled


def _cast_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"{c}__d") for c in columns]).drop(*columns).withColumnsRenamed(
        {f"{c}__d": c for c in columns}
    )


def tree_bins(train: DataFrame, categorical: list[str]) -> int:
    """Bins for a tree: one for each value of its widest category and for unknown ones, 64 at least."""
    counts = train.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max(64, *[n + 1 for n in counts])


# ---------------------------------------------------------------- CO2


# How the names of fuels that are burnt, and so emit CO2, begin.
COMBUSTION_FUELS = ("BENZYNA", "OLEJ", "GAZ", "MIESZANKA", "BIODIESEL", "ETANOL", "METANOL")


def co2_training_set(register: DataFrame) -> DataFrame:
    """Motor vehicles with a declared CO2; a 0 counts unless the fuel is burnt, where it can't be true."""
    motor = _cast_numeric(motor_vehicles(register), NUMERIC)
    burnt = F.coalesce(F.col("rodzaj_paliwa").rlike(f"^({'|'.join(COMBUSTION_FUELS)})"), F.lit(False))
    return motor.where((F.col("poziom_emisji_co2") > 0) | ((F.col("poziom_emisji_co2") == 0) & ~burnt))


def fit_co2_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    imputers, filled = _numeric_features(NUMERIC)
    stages = [
        *imputers,
        StringIndexer(inputCol="rodzaj_paliwa", outputCol="fuel_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, "fuel_ix"], outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="poziom_emisji_co2", maxIter=30, maxDepth=5, seed=seed, maxBins=tree_bins(train, ["rodzaj_paliwa"])),
    ]
    return Pipeline(stages=stages).fit(train)


def co2_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing declared CO2 of motor vehicles from engine size, power, mass, fuel and year.

    A declared 0 stands: it is the true value of an electric vehicle.
    """
    register = read_table(spark, folder, "vehicle_register")
    motor = _cast_numeric(motor_vehicles(register), NUMERIC)
    model = fit_co2_model(co2_training_set(register))
    missing = motor.where(F.col("poziom_emisji_co2").isNull())
    scored = model.transform(missing)
    return scored.select(
        "id", "wojewodztwo_kod", "rodzaj_paliwa", F.greatest(F.col("prediction"), F.lit(0.0)).alias("estimated_co2")
    )


def evaluate_co2(register: DataFrame, seed: int = 7) -> dict:
    """Held-out RMSE of the CO2 model and of predicting the training mean."""
    data = co2_training_set(register)
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = fit_co2_model(train, seed)
    mean = train.agg(F.avg("poziom_emisji_co2")).collect()[0][0]
    scored = model.transform(test)
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("poziom_emisji_co2")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("poziom_emisji_co2")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    return err.asDict()


# ---------------------------------------------------------------- fuel type

FUEL_NUMERIC = ["pojemnosc_skokowa_silnika", "moc_netto_silnika", "masa_wlasna", "reg_year", "poziom_emisji_co2", "srednie_zuzycie_paliwa"]


def _fuel_features(df: DataFrame) -> DataFrame:
    return _cast_numeric(motor_vehicles(df), FUEL_NUMERIC).withColumn(
        "has_co2", F.col("poziom_emisji_co2").isNotNull().cast("double")
    )


def fit_fuel_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Features, a random forest and the label decoding, fitted on rows with a known fuel.

    The label indexer is applied to the training rows only: in the scoring model it
    would drop exactly the rows to be scored, whose fuel is missing.
    """
    imputers, filled = _numeric_features(FUEL_NUMERIC)
    features = Pipeline(
        stages=[
            *imputers,
            StringIndexer(inputCol="kategoria_pojazdu", outputCol="category_ix", handleInvalid="keep"),
            StringIndexer(inputCol="rodzaj_pojazdu", outputCol="kind_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=[*filled, "has_co2", "category_ix", "kind_ix"], outputCol="features", handleInvalid="keep"),
        ]
    ).fit(train)
    label = StringIndexer(inputCol="rodzaj_paliwa", outputCol="label").fit(train)
    prepared = label.transform(features.transform(train))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=seed, maxBins=tree_bins(train, ["kategoria_pojazdu", "rodzaj_pojazdu"])).fit(prepared)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_fuel", labels=label.labels)
    return PipelineModel(stages=[features, forest, decode])


def fuel_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a missing fuel type of motor vehicles from technical attributes, learned from known fuels."""
    from pyspark.ml.functions import vector_to_array

    register = read_table(spark, folder, "vehicle_register")
    features = _fuel_features(register)
    model = fit_fuel_model(features.where(F.col("rodzaj_paliwa").isNotNull()))
    scored = model.transform(features.where(F.col("rodzaj_paliwa").isNull()))
    return scored.select("id", "wojewodztwo_kod", "predicted_fuel", F.array_max(vector_to_array("probability")).alias("confidence"))


def evaluate_fuel(register: DataFrame, seed: int = 7) -> dict:
    """Held-out accuracy of the fuel model and of always predicting the most common fuel."""
    data = _fuel_features(register).where(F.col("rodzaj_paliwa").isNotNull())
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = fit_fuel_model(train, seed)
    common = train.groupBy("rodzaj_paliwa").count().orderBy(F.desc("count"), "rodzaj_paliwa").first()["rodzaj_paliwa"]
    scored = model.transform(test)
    res = scored.agg(
        F.avg((F.col("predicted_fuel") == F.col("rodzaj_paliwa")).cast("double")).alias("accuracy"),
        F.avg((F.col("rodzaj_paliwa") == F.lit(common)).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    return res.asDict()
