WITH identified AS (
    SELECT
        *,
        row(${interval_keys}, interval_start, if(interval_start IS NULL, row_number() OVER (), 0))
            AS identity,
        list_value(*${summed_counters}) AS counters,
        coalesce(list_min(counters) < 0, false) AS reverses,
        coalesce(list_sum(counters), 0) AS amount
    FROM queue_interval
),
latest AS (
    SELECT
        *,
        count(*) OVER same_kind AS deliveries,
        first_value(amount) OVER (same_kind ORDER BY loaded_at, amount) AS first_amount
    FROM identified
    WINDOW same_kind AS (PARTITION BY identity, reverses)
    QUALIFY row_number() OVER (
        same_kind
        ORDER BY
            loaded_at DESC, entered DESC, amount DESC, [(n IS NOT NULL, n) FOR n IN counters] DESC,
            max_abandoned_time DESC, max_accepted_time DESC
    ) = 1
)
SELECT * EXCLUDE (identity, counters, reverses, amount, first_amount)
FROM latest AS this
WHERE NOT reverses OR NOT EXISTS (
    FROM latest AS delivery
    WHERE delivery.identity IS NOT DISTINCT FROM this.identity
      AND NOT delivery.reverses
      AND (
          delivery.loaded_at > this.loaded_at
          OR delivery.loaded_at = this.loaded_at
             AND delivery.first_amount = -this.amount
             AND delivery.amount <> -this.amount
      )
)
