SELECT * FROM cost_facts
