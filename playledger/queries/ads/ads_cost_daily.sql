SELECT * FROM cost_facts WHERE dtstatdate = DATE '2024-02-29'
