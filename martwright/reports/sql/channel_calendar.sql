-- Every calendar day once per channel.
SELECT date_day, unnest((SELECT list(channel) FROM dim_channel)) AS channel FROM dim_date
