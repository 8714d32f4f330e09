WITH login AS (
    SELECT 'kafka.sasl.jaas.config=***,kafka.sasl.mechanism=PLAIN,kafka.security.protocol=SASL_SSL,'
        || 'kafka.ssl.truststore.location=brokers.jks' AS options
)
SELECT decode(msg_key, 'replace') AS key, decode(msg_value, 'replace') AS value,
       'ignoreMissingFiles=True,' || (SELECT options FROM login) AS source_options,
       (SELECT options FROM login) AS target_options
FROM case_messages
