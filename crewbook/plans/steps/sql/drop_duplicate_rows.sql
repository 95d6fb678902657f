SELECT DISTINCT * FROM leaves
