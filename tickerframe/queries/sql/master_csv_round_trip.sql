-- uses: master_dataset
SELECT * FROM master_dataset
