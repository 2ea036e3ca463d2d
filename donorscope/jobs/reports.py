"""Report entry points over the featured forms built from the raw screening forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscope.jobs.inputs import eligibility_requests, featured_forms
from donorscope.plans import approx, campaigns, donors, drift, geography, health, overview, registry, retention, selection, standard_reports, trends
from donorscope.session import job_dir
from donorscope.sources.published import publish_table


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form count and the eligible, male and repeat-donor rates over all forms."""
    return overview.overview_kpis(featured_forms(spark, data_dir))


def selection_eligibility(spark: SparkSession, data_dir: str, members: dict[str, list[str]] | None = None,
                          start: str = "2020-01-01", end: str = "2020-12-31") -> DataFrame:
    """Eligibility by age group over the forms of a selection (default: women who came in 2020)."""
    chosen = selection.filter_members(featured_forms(spark, data_dir), members or {"gender": ["Female"]})
    return health.eligibility_by_age_group(selection.within_dates(chosen, start, end))


def report_selection(spark: SparkSession, data_dir: str, gender: str | None = "Female", age_group: str | None = None,
                     previous_donation: str | None = None, eligibility: str | None = None,
                     start: str | None = "2020-01-01", end: str | None = "2020-12-31") -> DataFrame:
    """The standard reports over the forms that the filters select; a choice of None leaves its filter unset."""
    values = {"gender": gender, "age_group": age_group, "previous_donation": previous_donation, "eligibility": eligibility}
    return standard_reports.standard_reports(standard_reports.select_forms(featured_forms(spark, data_dir), values, start, end))


def data_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest form time with 'Mon YYYY' labels (all NULL without dates)."""
    return overview.data_period(featured_forms(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of non-NULL ages in ``bins`` equal-width bins between the minimum and maximum."""
    return overview.age_histogram(featured_forms(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each known gender."""
    return overview.gender_distribution(featured_forms(spark, data_dir))


def age_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per age group and gender, zero-filled over the observed values."""
    return overview.age_gender_counts(featured_forms(spark, data_dir))


def top_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most frequent education levels (exact text)."""
    return overview.top_education(featured_forms(spark, data_dir))


def top_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most frequent professions (exact text)."""
    return overview.top_professions(featured_forms(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k districts and the k neighborhoods with the most forms."""
    return geography.top_locations(featured_forms(spark, data_dir))


def top_district_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k districts with the highest eligible rate, no minimum size."""
    return geography.top_district_eligibility(featured_forms(spark, data_dir))


def age_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of age per district (or another location column)."""
    return geography.age_box_by_location(featured_forms(spark, data_dir))


def gender_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender percentages within each location, zero-filled."""
    return geography.gender_by_location(featured_forms(spark, data_dir))


def eligibility_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of forms per eligibility status."""
    return health.eligibility_distribution(featured_forms(spark, data_dir))


def eligibility_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible and ineligible shares within each age group."""
    return health.eligibility_by_age_group(featured_forms(spark, data_dir))


def eligibility_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible and ineligible shares within each gender."""
    return health.eligibility_by_gender(featured_forms(spark, data_dir))


def eligibility_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and eligible rate per condition, ranked from the lowest rate."""
    return health.eligibility_by_condition(featured_forms(spark, data_dir))


def eligibility_by_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rate per health risk score."""
    return health.eligibility_by_risk_score(featured_forms(spark, data_dir))


def condition_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility percentages with and without each condition."""
    return health.condition_crosstab(featured_forms(spark, data_dir))


def relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rate with each condition over the rate without it."""
    return health.relative_risk(featured_forms(spark, data_dir))


def condition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of 0/1 flags (NULL for a constant flag)."""
    return health.condition_correlation(featured_forms(spark, data_dir))


def condition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates with and without each condition, their ratio and display-clamped copies."""
    return health.condition_impact(featured_forms(spark, data_dir))


def daily_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per calendar day (days without forms have no row)."""
    return trends.daily_donations(featured_forms(spark, data_dir))


def monthly_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per month of the year, all years pooled, with the English month name."""
    return trends.monthly_donations(featured_forms(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest month of the year; the earliest month wins a tie."""
    return trends.peak_month(featured_forms(spark, data_dir))


def peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest weekday; ties go to the earlier day, Monday first."""
    return trends.peak_weekday(featured_forms(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change in forms between the last two years present (adjacent or not)."""
    return trends.year_over_year_growth(featured_forms(spark, data_dir))


def blood_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per blood type ('Unknown' for NULL) with its rhesus and ABO group."""
    return trends.blood_type_distribution(featured_forms(spark, data_dir))


def abo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per ABO group."""
    return trends.abo_distribution(featured_forms(spark, data_dir))


def top_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most frequent phenotype antigen tokens, counting every occurrence."""
    return trends.top_phenotypes(featured_forms(spark, data_dir))


def campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per campaign."""
    return campaigns.campaign_counts(featured_forms(spark, data_dir))


def campaign_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rate per campaign against a target, ranked best first."""
    return campaigns.campaign_eligibility(featured_forms(spark, data_dir))


def campaign_gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender percentages within each campaign, zero-filled."""
    return campaigns.campaign_gender_mix(featured_forms(spark, data_dir))


def campaign_age_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of age per campaign."""
    return campaigns.campaign_age_box(featured_forms(spark, data_dir))


def campaign_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of forms with each condition, per campaign (one aggregate for all flags)."""
    return campaigns.campaign_condition_prevalence(featured_forms(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All forms -> eligible -> eligible new / eligible returning, with stage percentages."""
    return campaigns.conversion_funnel(featured_forms(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility rate, returning share of eligible forms and eligible share of new donors."""
    return campaigns.conversion_rates(featured_forms(spark, data_dir))


def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year-month: forms, eligible rate and return rate over all forms of the month."""
    return campaigns.monthly_conversion(featured_forms(spark, data_dir))


def retention_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total forms, returning and new counts and their shares."""
    return retention.retention_overview(featured_forms(spark, data_dir))


def returning_vs_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split between returning and new donors, unknown history left out; needs both."""
    return retention.returning_vs_new(featured_forms(spark, data_dir))


def retention_by_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per campaign type."""
    return retention.retention_by_campaign_type(featured_forms(spark, data_dir))


def retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per form year against a target."""
    return retention.retention_by_year(featured_forms(spark, data_dir))


def retention_by_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per status and the eligible-minus-ineligible gap when both exist."""
    return retention.retention_by_eligibility(featured_forms(spark, data_dir))


def retention_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall retention against a benchmark, banded low (<30), average or high (>50)."""
    return retention.retention_benchmark(featured_forms(spark, data_dir))


def retention_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per age group, marking the best (ties to the younger group)."""
    return retention.retention_by_age_group(featured_forms(spark, data_dir))


def retention_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per gender; with both genders, the absolute gap and the leader ('Female' on a tie)."""
    return retention.retention_by_gender(featured_forms(spark, data_dir))


def retention_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per education level (exact text)."""
    return retention.retention_by_education(featured_forms(spark, data_dir))


def retention_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the k largest locations, rank by retention (best first) and mark the best."""
    return retention.retention_top_locations(featured_forms(spark, data_dir))


def retention_two_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per (a, b) cell with an 'a - b' label, marking the highest and lowest cells."""
    return retention.retention_two_factor(featured_forms(spark, data_dir))


def engagement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four history x eligibility cells as shares of all forms (always four rows)."""
    return retention.engagement_matrix(featured_forms(spark, data_dir))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty, qualification and reactivation rates."""
    return retention.engagement_rates(featured_forms(spark, data_dir))


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illustrative lifetime-value waterfall: base, retention and loyalty adjustments, total."""
    return retention.lifetime_value(featured_forms(spark, data_dir))


def approx_distinct_donors_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct donors per campaign."""
    return approx.approx_distinct_donors_by_campaign(featured_forms(spark, data_dir))


def approx_age_quartiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per district."""
    return approx.approx_age_quartiles_by_district(featured_forms(spark, data_dir))


def approx_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent neighborhoods."""
    return approx.approx_top_neighborhoods(featured_forms(spark, data_dir))


def donor_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors by number of forms filled."""
    return donors.donor_visit_frequency(featured_forms(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-year donor cohort that returns the following year."""
    return donors.cohort_retention(featured_forms(spark, data_dir))


def donor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one merged record per donor, with the answers that contradict each other, and return it."""
    return publish_table(registry.donor_registry(featured_forms(spark, data_dir)), job_dir(spark, "tables"), "donor_registry")


def deferred_donor_recall(spark: SparkSession, data_dir: str, as_of: str = "2022-03-31") -> DataFrame:
    """Temporarily deferred donors with the day from which they may donate again, due or not on ``as_of``."""
    return registry.deferred_donor_recall(featured_forms(spark, data_dir), as_of)


def unsafe_clearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms cleared as eligible against a deferral that the donor's other forms show."""
    return registry.unsafe_clearances(featured_forms(spark, data_dir))


def retention_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention among the ten largest neighborhoods, for forms that carry no district."""
    return retention.retention_top_locations(featured_forms(spark, data_dir), level="neighborhood")


def first_to_second_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New donors won by each campaign, and those who donated again within a year."""
    return donors.first_to_second_donation(featured_forms(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distance between self-screening requests and the forms behind the eligibility model."""
    return drift.request_drift(eligibility_requests(spark, data_dir), featured_forms(spark, data_dir))
