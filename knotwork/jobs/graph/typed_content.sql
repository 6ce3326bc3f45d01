-- Content rows with the JSON type of their metadata.
SELECT * EXCLUDE (text), {{json_type_of_text}} AS json_type FROM (SELECT *, metadata AS text FROM node_content)
