"""Reporting: every scalar figure of the analyses gathered into one (figure, value) table.

Each figure comes from a one-row aggregate of an upstream result; ``stack`` turns each row into
(figure, value) rows. The results that several figures or tables need are stored once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.plans import careers, directors, duos, enrichment, genres, languages, quality, roles, runtime, series
from reelspark.plans.catalog import Catalog
from reelspark.plans.populations import successful_titles
from reelspark.plans.staging import clean_catalog
from reelspark.sources.sinks import scratch_dir, store, write_results


def figures(row: DataFrame, prefix: str) -> DataFrame:
    """All columns of a one-row frame as (figure, value) rows, values as text."""
    cols = row.columns
    parts = ", ".join(f"'{prefix} {c}', CAST(`{c}` AS STRING)" for c in cols)
    return row.select(F.expr(f"stack({len(cols)}, {parts}) AS (figure, value)"))


class Analyses:
    """The tables that the report draws on, each computed once, on first use, and stored in ``folder``."""

    def __init__(self, catalog: Catalog, folder: str):
        self.catalog, self.folder = catalog, folder.rstrip("/")

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        return store(df, f"{self.folder}/{name}")

    @cached_property
    def runtimes(self) -> DataFrame:
        return self._kept("runtimes", runtime.genre_runtime_stats(self.catalog.titles))

    @cached_property
    def outliers(self) -> DataFrame:
        return self._kept("outliers", runtime.runtime_outliers(self.catalog.titles))

    @cached_property
    def popularity(self) -> DataFrame:
        return self._kept("popularity", genres.genre_year_popularity(self.catalog.titles, self.catalog.ratings))

    @cached_property
    def one_hit(self) -> dict[int, DataFrame]:
        """One-hit directors by the least votes of their films."""
        c = self.catalog
        return {votes: self._kept(f"one_hit_{votes}", directors.one_hit_directors(c.titles, c.crew, c.ratings, c.people, min_votes=votes))
                for votes in (100, 1000)}

    @cached_property
    def declining(self) -> DataFrame:
        c = self.catalog
        return self._kept("declining", series.series_decline(c.titles, c.episodes, c.ratings))

    @cached_property
    def multilingual(self) -> DataFrame:
        c = self.catalog
        films = successful_titles(c.titles, c.ratings)
        spoken = languages.original_language(films, c.akas, languages.language_table(c.log("language_lookups")))
        return self._kept("multilingual", languages.multilingual_actors(films, spoken, c.credits, c.people))

    @cached_property
    def peaks(self) -> DataFrame:
        c = self.catalog
        return self._kept("peaks", careers.early_peak_actors(c.titles, c.credits, c.ratings, c.people))

    @cached_property
    def versatile(self) -> DataFrame:
        c = self.catalog
        played = self._kept("roles", roles.movie_roles(c.titles, c.crew, c.credits, c.ratings))
        return self._kept("versatile", roles.comparable_people(roles.role_performance(played, roles.multi_talented(played), c.people)))

    @cached_property
    def pairs(self) -> DataFrame:
        c = self.catalog
        return self._kept("pairs", duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people))

    @cached_property
    def enriched(self) -> tuple[DataFrame, DataFrame]:
        """Selected films and their lead people, with texts."""
        c = self.catalog
        selected = self._kept("selected", enrichment.top_films_per_group(c.titles, c.ratings))
        texts = self._kept("texts", enrichment.texts_with_lineage(c.log("article_links"), c.log("page_texts")))
        return (self._kept("films", enrichment.enriched_films(selected, texts)),
                self._kept("people", enrichment.enriched_people(enrichment.film_people(selected, c.credits), c.people, texts)))


def report_figures(found: Analyses) -> DataFrame:
    """Every scalar figure of the analyses as (figure, value) rows."""
    outliers = runtime.outlier_bounds(found.runtimes).select(
        "z_low_below_floor", "iqr_low_below_floor", "mean_above_median").limit(1)
    scope = enrichment.enrichment_scope(*found.enriched).select(
        F.concat(F.lit("enrichment "), F.col("item")).alias("figure"), F.col("value").cast("string").alias("value"))
    parts = [
        figures(quality.future_titles_kept(found.catalog.titles), "cleaning"),
        figures(outliers, "runtime"),
        figures(genres.top_vs_rest_figures(genres.top_vs_rest(found.popularity)), "genres"),
        figures(directors.one_hit_sensitivity(found.one_hit[100], found.one_hit[1000]), "one-hit"),
        figures(series.series_decline_summary(found.declining), "series"),
        figures(careers.early_peak_summary(found.peaks), "careers"),
        figures(languages.english_share(found.multilingual), "languages"),
        figures(found.versatile.where("talents = 'total'").select("people_with_both"), "roles"),
        figures(duos.lift_significance(found.pairs), "pairs"),
        figures(duos.lift_diagnostics(found.pairs), "pairs"),
        scope,
    ]
    return reduce(DataFrame.unionByName, parts)


def report_tables(found: Analyses, rows_removed: DataFrame) -> dict[str, DataFrame]:
    """Every table of the report by name; ``rows_removed`` is the report of the cleaning run."""
    films, people = found.enriched
    extremes = duos.extreme_pairs(found.pairs)
    return {
        "preparation_rows_removed": rows_removed,
        "preparation_values_nulled": quality.values_nulled_audit(found.catalog),
        "q1_bounds": runtime.outlier_bounds(found.runtimes),
        "q1_totals": runtime.outlier_totals(found.outliers),
        "q1_shortest": runtime.shortest_outliers(found.outliers),
        "q2_shares": genres.rank_share_pivot(genres.top_genres(found.popularity)),
        "q3_per_decade": genres.top_vs_rest_by_decade(genres.top_vs_rest(found.popularity)),
        "q4_other_movies": directors.other_films_histogram(found.one_hit[100]),
        "q4_one_hit_directors_1000votes": found.one_hit[1000],
        "q5_summary": series.series_decline_summary(found.declining),
        "q6_people_by_languages": languages.people_by_language_count(found.multilingual),
        "q6_language_pairs": languages.language_pairs(found.multilingual),
        "q7_drop_sizes": careers.rating_drop_histogram(found.peaks),
        "q8_people_with_both": found.versatile,
        "enrichment_scope": enrichment.enrichment_scope(films, people),
        "enrichment_per_decade": enrichment.coverage_by_decade(films, people),
        "enrichment_per_genre": enrichment.coverage_by_genre(films),
        "enrichment_per_role": enrichment.coverage_by_role(people),
        "enrichment_text_length": enrichment.text_length_stats(films, people),
        "duos_by_baseline_quartile": duos.lift_by_baseline_quartile(found.pairs),
        "duos_lift_distribution": duos.lift_histogram(found.pairs),
        "duos_by_decade": duos.lift_by_decade(found.pairs),
        "duos_highest_lift": extremes.where("side = 'highest'"),
        "duos_lowest_lift": extremes.where("side = 'lowest'"),
        "duos_most_duos_per_director": duos.pairs_per_director(found.pairs),
        "figures": report_figures(found),
    }


def report_run(catalog: Catalog, out_dir: str) -> DataFrame:
    """Clean the catalogue once and write every table of the report: (result, path, rows)."""
    root = out_dir.rstrip("/")
    cleaned, removed = clean_catalog(catalog, f"{root}/cleaned")
    return write_results(report_tables(Analyses(cleaned, f"{root}/analyses"), removed), f"{root}/report")


# Jobs over a catalogue folder.

def report_figures_job(spark, data_dir: str) -> DataFrame:
    return report_figures(Analyses(Catalog.open(spark, data_dir), scratch_dir(spark, "analyses")))


def report_run_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return report_run(Catalog.open(spark, data_dir), out_dir or scratch_dir(spark, "report"))
