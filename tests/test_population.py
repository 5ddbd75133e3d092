"""Tests comparing the census analyses with hand-calculated results on synthetic files."""

from horma.jobs.census import census_harmonize
from horma.plans import population
from tests.support import make_rows, sorted_values, values


def census(**files: str) -> list[dict]:
    """Build census file rows from semicolon-separated data lines, keyed by area and year."""
    file_rows = [
        (f"census/{name}.csv", f"0,7,7;{lines}".replace(";", "\r\n"))
        for name, lines in files.items()
    ]
    return make_rows("file_name content", *file_rows)


def test_harmonize_maps_labels_to_ages_and_keeps_first_valid_line(spark, tables):
    files = census(
        a2010="100, 1 ,0;101,5,5;100,9,9;3,*,1;4,1", a2020="0,5,5;1,2,3;101,4,5"
    )
    assert sorted_values(census_harmonize(spark, tables(landing_files=files))) == [
        *[("a", 2010, 100, "F", 0), ("a", 2010, 100, "M", 1)],
        *[("a", 2020, 0, "F", 3), ("a", 2020, 0, "M", 2)],
        *[("a", 2020, 100, "F", 5), ("a", 2020, 100, "M", 4)],
    ]


def test_age_sex_profile_groups_by_five_year_band(spark, tables):
    files = census(a2010="0,1,1;4,0,3;5,2,0;99,0,1;100,1,1", b2010="0,0,0")
    assert sorted_values(
        population.census_age_sex_profile(spark, tables(landing_files=files))
    ) == [
        ("a", 2010, 0, 1, 4, 0.5, 25.0),
        ("a", 2010, 5, 2, 0, 0.2, None),
        ("a", 2010, 95, 0, 1, 0.1, 0.0),
        ("a", 2010, 100, 1, 1, 0.2, 100.0),
        ("b", 2010, 0, 0, 0, None, None),
    ]


def test_census_change_is_null_for_missing_age_band(spark, tables):
    files = census(a2010="4,8,0", a2020="5,6,3;6,1,2", a2015="50,1,1")
    assert sorted_values(
        population.census_change(spark, tables(landing_files=files))
    ) == [
        ("a", 0, "F", 0, 3, 3, None),
        ("a", 0, "M", 8, 6, -2, -25.0),
        ("a", 5, "F", None, 2, None, None),
        ("a", 5, "M", None, 1, None, None),
    ]


def test_indicators_at_age_range_boundaries(spark, tables):
    files = census(
        a2010="14,4,4;15,1,0;22,1,0;23,2,0;25,3,0;62,5,0;64,8,0;65,1,1", b2010="1,0,0"
    )
    assert sorted_values(
        population.census_indicators(spark, tables(landing_files=files))
    ) == [
        ("a", 2010, 30, 25, 50.0, 25.0, 150.0),
        ("b", 2010, 0, None, None, None, None),
    ]


def test_projection_applies_cohort_change_ratios(spark, tables):
    # The male cohort change ratios by target age band are 2 (band 0), 1/2 (10) and 1/4 (80).
    files = census(
        a2010="9,8,0;10,3,0;70,6,0;100,2,0", a2020="1,6,5;20,4,0;81,2,0", b2020="1,1,1"
    )
    rows = values(population.census_projection(spark, tables(landing_files=files)))
    assert len(rows) == 54
    assert sorted(row[1:] for row in rows if row[-1]) == [
        *[("M", 2030, 0, 8.0), ("M", 2030, 10, 3.0), ("M", 2030, 80, 0.5)],
        *[("M", 2040, 0, 6.0), ("M", 2040, 10, 4.0), ("M", 2040, 80, 0.125)],
        *[("M", 2050, 0, 8.0), ("M", 2050, 10, 3.0), ("M", 2050, 80, 0.03125)],
    ]


def test_customer_penetration_uses_age_in_completed_years(spark, tables):
    birth_dates = ["2026-01-01", "2016-01-01", "2015-12-31", "1925-01-01", "1924-12-31"]
    source = tables(
        landing_files=census(**{"09a2020": "1,0,100;101,5,50", "09b2020": "10,0,400"}),
        neighborhoods=make_rows("state_code", "09"),
        shoppers=make_rows(
            "customer_id birth_date sex",
            *[(n, day, "f") for n, day in enumerate(birth_dates)],
        ),
    )
    assert sorted_values(population.customer_penetration(spark, source)) == [
        ("09", "F", 0, 500, 1, 2.0),
        ("09", "F", 100, 50, 1, 20.0),
        ("09", "M", 0, 0, 0, None),
        ("09", "M", 100, 5, 0, 0.0),
    ]
