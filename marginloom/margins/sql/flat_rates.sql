-- The first rate of each kind and channel.
SELECT kind, channel, arg_min(rate, rule_id)::DECIMAL(30, 4) AS rate FROM rate_rules GROUP BY ALL
