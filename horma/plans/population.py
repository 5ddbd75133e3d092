"""Census demographics and customer penetration reports.

Window partitions are bounded because an area has at most 101 distinct ages per census.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from horma.functions.dates import CLOSING_DATE, age_in_years
from horma.functions.enums import SEXES, normalize_enum
from horma.functions.numbers import sum_where
from horma.sources.census import (
    TOP_AGE,
    unpivot_by_sex,
    parse_census,
    population_by_age,
)
from horma.sources.retail import Source, open_tables
from horma.sources.text_files import read_landing_lines

EARLIER_CENSUS = 2010
LATEST_CENSUS = 2020
DECADE = 10

# Maps each ten-year age band to its cohort's bands a decade earlier (the parents' bands for
# children). The last band is open-ended.
BAND_SOURCES = {
    0: (10, 20, 30),
    **{band: (band - DECADE,) for band in range(10, 80, DECADE)},
    80: (70, 80),
}


def census_age_sex_profile(
    spark: SparkSession, source: Source, *, width: int = 5
) -> DataFrame:
    """Return each area's population pyramid: share and males per 100 females by age band."""
    population = col("males") + col("females")
    return _aggregate_by_age_band(
        _load_population_by_age(spark, source), width
    ).withColumns(
        {
            "share": try_divide(
                population, F.sum(population).over(Window.partitionBy("area", "year"))
            ),
            "sex_ratio": try_divide(100 * col("males"), "females"),
        }
    )


def census_change(
    spark: SparkSession,
    source: Source,
    *,
    earlier: int = EARLIER_CENSUS,
    later: int = LATEST_CENSUS,
    width: int = 5,
) -> DataFrame:
    """Return the population change between two censuses per area, age band and sex.

    The change is null if the band is missing from either census.
    """
    earlier_col = f"population_{earlier}"
    later_col = f"population_{later}"
    year = col("year")
    population = col("population")
    return (
        unpivot_by_sex(
            _load_population_by_age(spark, source).where(year.isin(earlier, later))
        )
        .groupBy("area", _age_band(width), "sex")
        .agg(
            F.sum(when(year == earlier, population)).alias(earlier_col),
            F.sum(when(year == later, population)).alias(later_col),
        )
        .withColumn("change", col(later_col) - col(earlier_col))
        .withColumn("change_pct", try_divide(100 * col("change"), earlier_col))
    )


def census_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median age, dependency ratio, ageing index and Whipple's index per area and census.

    Whipple's index is 100 with no age heaping and 500 if all ages are reported as multiples of 5.
    """
    age = col("age")
    population = col("males") + col("females")
    census_window = Window.partitionBy("area", "year")
    area_total = F.sum(population).over(census_window)
    reaches_median = (
        2 * F.sum(population).over(census_window.orderBy("age")) >= area_total
    ) & (area_total > 0)

    children = sum_where(age < 15, population)
    working_age = sum_where(age.between(15, 64), population)
    elderly = sum_where(age >= 65, population)
    whipple_base = sum_where(age.between(23, 62), population)
    heaped_count = sum_where(age.isin(list(range(25, 61, 5))), population)
    return (
        _load_population_by_age(spark, source)
        .withColumn("past_half", reaches_median)
        .groupBy("area", "year")
        .agg(
            F.sum(population).alias("population"),
            F.min(when(col("past_half"), age)).alias("median_age"),
            try_divide(100 * (children + elderly), working_age).alias(
                "dependency_ratio"
            ),
            try_divide(100 * elderly, children).alias("ageing_index"),
            try_divide(500 * heaped_count, whipple_base).alias("heaping_index"),
        )
    )


def census_projection(
    spark: SparkSession, source: Source, *, until: int = 2050
) -> DataFrame:
    """Project each area's population by sex and ten-year age band for each decade up to `until`.

    Uses the Hamilton-Perry method, which holds the cohort change ratios between the two censuses
    constant. Areas missing from either census are excluded.
    """
    bands = list(BAND_SOURCES)
    band = least(_age_band(DECADE), lit(bands[-1]))

    def sum_by_band(year: int) -> Column:
        in_year = col("year") == year
        band_totals = [
            sum_where(in_year & (band == b), col("population")) for b in bands
        ]
        return array(*band_totals).cast("array<double>")

    def sum_source_bands(counts: Column) -> Column:
        return array(
            *[sum(counts[bands.index(src)] for src in BAND_SOURCES[b]) for b in bands]
        )

    cohort_ratios = zip_with(
        f"in_{LATEST_CENSUS}",
        sum_source_bands(col(f"in_{EARLIER_CENSUS}")),
        lambda latest, earlier: zeroifnull(try_divide(latest, earlier)),
    )
    projected = (
        unpivot_by_sex(
            _load_population_by_age(spark, source).where(
                col("year").isin(EARLIER_CENSUS, LATEST_CENSUS)
            )
        )
        .groupBy("area", "sex")
        .agg(
            (F.min("year") < F.max("year")).alias("has_both"),
            *[
                sum_by_band(year).alias(f"in_{year}")
                for year in (EARLIER_CENSUS, LATEST_CENSUS)
            ],
        )
        .where("has_both")
        .withColumn("ratios", cohort_ratios)
    )
    years = range(LATEST_CENSUS + DECADE, until + 1, DECADE)
    for year in years:
        projected_counts = zip_with(
            "ratios", sum_source_bands(col(f"in_{year - DECADE}")), lambda r, n: r * n
        )
        projected = projected.withColumn(f"in_{year}", projected_counts)
    year_structs = [
        struct(lit(y).alias("year"), col(f"in_{y}").alias("people")) for y in years
    ]
    population_by_band = map_from_arrays(lit(bands), "people")
    return projected.select("area", "sex", inline(array(*year_structs))).select(
        "area", "sex", "year", explode(population_by_band).alias("band", "population")
    )


def customer_penetration(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    year: int = LATEST_CENSUS,
) -> DataFrame:
    """Return customers per thousand inhabitants by state, sex and ten-year age band."""
    tables = open_tables(spark, source)
    # Area names start with the municipality code, whose first two digits are the state code.
    population = (
        unpivot_by_sex(
            _load_population_by_age(spark, tables).where(col("year") == year)
        )
        .groupBy(substring("area", 1, 2).alias("state_code"), "sex", _age_band(DECADE))
        .agg(F.sum("population").alias("population"))
    )
    customers = (
        tables["shoppers"]
        .withColumn("age", age_in_years("birth_date", as_of))
        .where(col("age").between(0, TOP_AGE))
        .join(tables["neighborhoods"], "neighborhood_id")
        .groupBy(
            "state_code",
            normalize_enum(col("sex"), SEXES).alias("sex"),
            _age_band(DECADE),
        )
        .agg(count("*").alias("customers"))
    )
    return (
        population.join(customers, ["state_code", "sex", "band"], "left")
        .fillna({"customers": 0})
        .withColumn("per_thousand", try_divide(1000 * col("customers"), "population"))
    )


def _load_population_by_age(spark: SparkSession, source: Source) -> DataFrame:
    return population_by_age(
        parse_census(read_landing_lines(open_tables(spark, source), "census"))
    )


def _age_band(width: int) -> Column:
    return (floor(col("age") / width) * width).cast("int").alias("band")


def _aggregate_by_age_band(df: DataFrame, width: int) -> DataFrame:
    return df.groupBy("area", "year", _age_band(width)).agg(
        F.sum("males").alias("males"), F.sum("females").alias("females")
    )
