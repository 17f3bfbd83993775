"""Run the eight catalogue questions in one session on the cleaned catalogue, writing each result.

The catalogue is cleaned and written once, then every question reads the stored cleaned tables,
so no question repeats the cleaning work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelspark.plans import careers, directors, duos, genres, languages, roles, runtime, series
from reelspark.plans.catalog import Catalog
from reelspark.plans.populations import successful_titles
from reelspark.plans.staging import clean_catalog
from reelspark.sources.sinks import scratch_dir, write_results


def question_results(c: Catalog) -> dict[str, DataFrame]:
    """Every question's result frame over one (cleaned) catalogue, by result name."""
    popularity = genres.genre_year_popularity(c.titles, c.ratings)
    outliers = runtime.runtime_outliers(c.titles)
    films = successful_titles(c.titles, c.ratings)
    resolved = languages.original_language(films, c.akas, languages.language_table(
        c.log("language_lookups")))
    movie_roles = roles.movie_roles(c.titles, c.crew, c.credits, c.ratings)
    talented = roles.multi_talented(movie_roles)
    top, top_vs_rest = genres.top_genres(popularity), genres.top_vs_rest(popularity)
    performance = roles.role_performance(movie_roles, talented, c.people)
    return {
        "q1_genre_runtime_stats": runtime.genre_runtime_stats(c.titles),
        "q1_runtime_outliers": outliers,
        "q1_outlier_counts": runtime.outlier_counts(outliers),
        "q2_top_genres_per_year": top,
        "q2_top_genre_frequency": genres.top_genre_frequency(top),
        "q3_top_vs_rest": top_vs_rest,
        "q3_top_vs_rest_summary": genres.top_vs_rest_summary(top_vs_rest),
        "q4_one_hit_directors": directors.one_hit_directors(c.titles, c.crew, c.ratings, c.people),
        "q5_series_decline": series.series_decline(c.titles, c.episodes, c.ratings),
        "q6_language_coverage": languages.language_coverage(resolved),
        "q6_titles_per_language": languages.titles_per_language(resolved),
        "q6_multilingual_actors": languages.multilingual_actors(films, resolved, c.credits, c.people),
        "q7_early_peak_actors": careers.early_peak_actors(c.titles, c.credits, c.ratings, c.people),
        "q8_multi_talented": talented,
        "q8_role_performance": performance,
        "q8_role_combination_summary": roles.role_combination_summary(movie_roles, talented),
        "q8_role_profile_summary": roles.role_profile_summary(performance),
        "pairs_duo_lift": duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people),
    }


def exploration_run(catalog: Catalog, out_dir: str) -> DataFrame:
    """Clean once, answer every question, write each result; returns (result, path, rows)."""
    root = out_dir.rstrip("/")
    cleaned, _ = clean_catalog(catalog, f"{root}/cleaned")
    return write_results(question_results(cleaned), f"{root}/results")


# Jobs over a catalogue folder.

def exploration_run_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return exploration_run(Catalog.open(spark, data_dir), out_dir or scratch_dir(spark, "exploration"))
