-- uses: load_classification
FROM load_classification
