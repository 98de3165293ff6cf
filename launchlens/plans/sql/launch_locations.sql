-- uses: locations
SELECT id_empreendimento, x, y, n_rows, n_addresses, endereco_duplicado FROM loc
