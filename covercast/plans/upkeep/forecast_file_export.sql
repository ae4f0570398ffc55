SELECT id, visitors FROM forecasts WHERE run = 'a'
