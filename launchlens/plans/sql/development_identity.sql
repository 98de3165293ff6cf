-- uses: developments
SELECT id_empreendimento, empreendimento, endereco, agente, agente_ajust, data_lancamento, data_lancamento_ult, ano
FROM dev
