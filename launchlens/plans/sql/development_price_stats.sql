-- uses: developments
SELECT id_empreendimento, vgv, preco_m2, vgv_deflacionado, preco_m2_deflacionado FROM dev
