-- The loadable rows with their arrival: their number from 1, by load and file order.
SELECT *, row_number() OVER (ORDER BY load_date, row_id) AS arrival FROM loadable_rows
