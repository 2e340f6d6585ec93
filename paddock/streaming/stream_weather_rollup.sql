-- After every sample has streamed in, the weather table equals the batch race weather.
SELECT * FROM collect_weather
