"""Model calls: resolving logged calls and calling user-supplied models in batch.

``enrich_with_models`` resolves the logged calls of each (alert, step): the first
successful try in fallback order, or the last error.  ``call_models`` makes live calls
through user callables: prompts are de-duplicated first, so each distinct prompt is sent
once however many alerts share it, and the calls run inside ``mapInPandas`` tasks, so
the partition count bounds concurrency.  Store the replies (``call_models`` output)
before reusing them: a re-run task calls the models again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.text import strip_ws
from seaward.operators.dedup import distinct_alerts, distinct_replies

Model = tuple[str, Callable[[str], str]]


def _succeeded():
    return F.col("reply").isNotNull() & F.col("error").isNull()


def enrich_with_models(replies: DataFrame) -> DataFrame:
    """Per (alert_id, step): reply and model_name of the first successful try (by
    attempt, then reply_id), or null with the last try's error; and the try count."""
    tries = distinct_replies(
        replies.select("reply_id", "alert_id", "step", "model_name", "attempt", "reply", "error")
    )
    first_ok = F.min(
        F.when(_succeeded(), F.struct("attempt", "reply_id", "reply", "model_name"))
    )
    last_try = F.max(F.struct("attempt", "reply_id", "error"))
    resolved = tries.groupBy("alert_id", "step").agg(
        first_ok.alias("_ok"), last_try.alias("_last"), F.count(F.lit(1)).alias("tries")
    )
    return resolved.select(
        "alert_id",
        "step",
        F.col("_ok.reply").alias("reply"),
        F.col("_ok.model_name").alias("model_name"),
        F.when(F.col("_ok").isNull(), F.col("_last.error")).alias("error"),
        "tries",
    )


def model_successes(replies: DataFrame, step: str) -> DataFrame:
    """Per alert, the first successful reply of each model for one step:
    ``primary_reply`` and ``fallback_reply`` (null when that model never succeeded)."""
    tries = distinct_replies(
        replies.filter(F.col("step") == F.lit(step)).select(
            "reply_id", "alert_id", "model_name", "attempt", "reply", "error"
        )
    )

    def first_of(model: str):
        ok = _succeeded() & (F.col("model_name") == F.lit(model))
        return F.min(F.when(ok, F.struct("attempt", "reply_id", "reply")))["reply"]

    return tries.groupBy("alert_id").agg(
        first_of(S.PRIMARY_MODEL).alias("primary_reply"),
        first_of(S.FALLBACK_MODEL).alias("fallback_reply"),
    )


def categorize_alerts(alerts: DataFrame, replies: DataFrame) -> DataFrame:
    """Per distinct alert, the trimmed reply of its first successful category call and
    the model that gave it; null when no call succeeded or none was logged."""
    resolved = enrich_with_models(replies.filter(F.col("step") == F.lit("category")))
    ids = distinct_alerts(alerts.select("alert_id"))
    return ids.join(resolved.select("alert_id", "reply", "model_name"), "alert_id", "left").select(
        "alert_id", strip_ws(F.col("reply")).alias("category"), "model_name"
    )


def call_models(
    df: DataFrame,
    prompt_col: str,
    models: Sequence[Model],
    tasks: int = 8,
) -> DataFrame:
    """Send every distinct prompt to the models in order until one answers.

    ``models`` is a list of ``(name, callable)``; a callable takes the prompt and returns
    the reply text, and any exception moves on to the next model.  The result has one
    row per distinct prompt: ``prompt``, ``reply``, ``model_name`` and ``error`` (the
    last failure when every model failed).  Join it back on ``prompt``.  The calls are
    spread over ``tasks`` tasks, each making one call at a time.  The callables
    are pickled to the workers, so they must be importable there.
    """
    names = [name for name, _ in models]
    calls = [fn for _, fn in models]

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies, used, errors = [], [], []
            for prompt in batch["prompt"]:
                reply = model = error = None
                for name, fn in zip(names, calls):
                    try:
                        reply, model, error = fn(prompt), name, None
                        break
                    except Exception as exc:
                        error = f"{name}: {exc}"
                replies.append(reply)
                used.append(model)
                errors.append(error)
            yield pd.DataFrame(
                {"prompt": batch["prompt"], "reply": replies, "model_name": used, "error": errors}
            )

    prompts = df.select(F.col(prompt_col).alias("prompt")).filter(F.col("prompt").isNotNull()).distinct()
    return prompts.repartition(tasks, "prompt").mapInPandas(
        answer, "prompt string, reply string, model_name string, error string"
    )


_TRY = [("attempt", pa.int32()), ("model_name", pa.string()), ("reply", pa.string()), ("error", pa.string()), ("latency_ms", pa.int64())]
_RUN = pa.schema(
    [("alert_id", pa.int64()), ("full_context", pa.bool_()), ("started_at", pa.timestamp("us")), ("seconds", pa.float64()),
     ("reply", pa.string()), ("model_name", pa.string()), ("tries", pa.list_(pa.struct(_TRY)))]
)
RUN_CALLS = (
    "alert_id long, full_context boolean, started_at timestamp_ntz, seconds double, reply string, model_name string, "
    "tries array<struct<attempt:int,model_name:string,reply:string,error:string,latency_ms:long>>"
)


def timed_plan_calls(
    prompts: DataFrame, full: Sequence[Model], degraded: Sequence[Model], tasks: int = 8
) -> DataFrame:
    """Plan each alert in both modes with live models and record every try.

    ``prompts`` has one row per alert: alert_id, ``degraded_prompt`` and ``full_prompt``; a null
    prompt makes no call.  In each mode the models are tried in order until one answers; an
    error, or a reply that is no text, counts as a failed try.  Two rows per alert come out:
    when planning started (UTC), how many seconds its tries took together, the reply that
    counts, and all tries, numbered through both modes.  Times are measured around each call.
    """
    modes = ((False, "degraded_prompt", list(degraded)), (True, "full_prompt", list(full)))

    def planned(row: dict, mode: bool, prompt: str | None, models: list[Model], made: int) -> dict:
        run = {"alert_id": row["alert_id"], "full_context": mode, "seconds": 0.0, "tries": []}
        run["started_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        for name, call in models if prompt is not None else []:
            reply = error = None
            start = time.perf_counter()
            try:
                reply = call(prompt)
                if reply is not None and not isinstance(reply, str):
                    reply, error = None, f"reply is no text but {type(reply).__name__}"
            except Exception as failure:
                error = f"{type(failure).__name__}: {failure}"
            took = time.perf_counter() - start
            run["seconds"] += took
            run["tries"].append({"attempt": made + len(run["tries"]) + 1, "model_name": name, "reply": reply,
                                 "error": error, "latency_ms": round(took * 1000)})
            if reply is not None:
                run |= {"reply": reply, "model_name": name}
                break
        return run

    def record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs: list[dict] = []
                for mode, prompt, models in modes:
                    runs.append(planned(row, mode, row[prompt], models, sum(len(r["tries"]) for r in runs)))
                yield pa.RecordBatch.from_pylist(runs, _RUN)

    spread = prompts.select("alert_id", "degraded_prompt", "full_prompt").repartition(tasks, "alert_id")
    return spread.mapInArrow(record, RUN_CALLS)
