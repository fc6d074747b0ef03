"""surveyscope: satisfaction-survey analytics as Spark DataFrame jobs.

The library turns a raw survey export (one row per saved response version) and a
small set of configuration tables (themes, keywords, questions, answer scales,
sentiment scale, stop words, free-text channels) into the report tables of a
satisfaction dashboard: headline indicators, question and theme scores, theme
mentions in free text, sentiment mixes, frequent words, relevant quotes and
summary prompts. Every report is computed for every region slice in one job.

Layout:

* ``spec``        -- the survey description (``SurveySpec``) read from the config tables
* ``sources``     -- table loading, schema conformance and workbook ingest
* ``functions``   -- column expressions (number parsing, theme matching, tokens, rounding)
* ``operators``   -- DataFrame -> DataFrame building blocks and reports
* ``plans``       -- runnable jobs that read a folder of tables and return a report
* ``streaming``   -- Structured Streaming jobs that keep reports current
"""

from surveyscope.spec import SurveySpec, load_spec

__all__ = ["SurveySpec", "load_spec"]
