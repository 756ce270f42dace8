SELECT response_id, execution_date, execution_date[1:4] AS year, execution_date[6:7] AS month,
    execution_date[9:10] AS day
FROM api_responses
